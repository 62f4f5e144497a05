"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last is a filter: it returns input rows unchanged with all columns, so extra
columns pass through regardless of their names or null values. All stages return an empty result
for empty input and process texts of any length without truncation.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wardline import start_session
from wardline.llm import corpus, exact_dedup, language_id, near_dedup, packing, toxicity
from wardline.llm.queries import WORD_TOKENIZER, read_table
from wardline.llm.tokenizing import TextTokenizer
from wardline.sources.scratch import delete_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity tagger trained on ``labels``.

    Null and empty texts are kept. Scores depend only on the text, so duplicate rows get the same
    result and the ID may be null. Null labels are ignored. If there are no toxic labels, all rows
    are kept.
    """
    tagger = toxicity.fit_toxicity_tagger(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, tagger)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or cannot be classified as the corpus's languages.

    The confidence threshold of 0.5 is inclusive. Predictions depend only on the text, so duplicate
    rows get the same result and the ID and ``lang`` may be null. If every ``lang`` is null, all
    texts containing letters are kept.
    """
    tagger = language_id.fit_language_tagger(read_table(spark, sf_dir, "documents"))
    return language_id.filter_by_language(docs, tagger)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and keep one row per group: the longest text.

    Ties are broken by smallest ID, nulls last. Null, empty and blank texts are treated as equal.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 0.8.
    Null IDs sort last, and identical rows are reduced to one. Null, empty and blank texts are
    always kept.
    """
    return near_dedup.drop_near_duplicates(docs, near_dedup.NearDedupConfig(5, 0.8))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per document piece.

    A null or empty text becomes a single end token, and a null source never causes a conflict.
    Duplicate rows and rows with a null ID are packed too. Best-fit ties go to the oldest sequence.
    """
    return packing.pack_documents(docs, TextTokenizer.load(spark, WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each output is deleted once the next is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, sf_dir), name)
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("tables", help="a folder with the tables documents and labels")
    parser.add_argument(
        "output", help="a new folder for the places of the documents that stay"
    )
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
