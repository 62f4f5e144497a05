import pytest

from wardline.llm.sampling import SampleLimits, sample_per_label

SAMPLE_BOUND = SampleLimits(rows=60, chars=10_000)
DISTINCT, REPEATS = 600, 300


@pytest.fixture(scope="module")
def with_hot_row(spark):
    """A third of the rows duplicate one row that is sampled and ranks near the top by both hashes."""
    df = spark.range(100_000).selectExpr("id", "1 AS label", "'text ' || id AS text")
    hot_df = df.filter(
        f"pmod(xxhash64(id), {DISTINCT + REPEATS}) < {SAMPLE_BOUND.rows}"
    )
    hot_df = hot_df.selectExpr(
        "*", "greatest(xxhash64(id), xxhash64(label, text)) AS rank"
    )
    duplicates = [hot_df.orderBy("rank").first()[:3]] * REPEATS
    return df.filter(f"id < {DISTINCT}").union(
        spark.createDataFrame(duplicates, df.schema)
    )


@pytest.mark.parametrize("texts_apart", [False, True])
def test_duplicate_rows_do_not_dominate_sample(with_hot_row, texts_apart):
    if texts_apart:
        sample = sample_per_label(
            with_hot_row.drop("text"), SAMPLE_BOUND, with_hot_row.drop("label")
        )
    else:
        sample = sample_per_label(with_hot_row, SAMPLE_BOUND)
    texts = sample["text"].to_pylist()
    assert SAMPLE_BOUND.rows / 2 <= len(set(texts)) == len(texts) <= SAMPLE_BOUND.rows
