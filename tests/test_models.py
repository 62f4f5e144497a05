"""Tests for train/test splits and model training, persistence, export and scoring."""

import math
import shutil
from collections import Counter, defaultdict
from functools import partial
from random import Random
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pandas as pd
import pytest
from onnxruntime.datasets import get_example
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.rows import table
from wardline import Warehouse
from wardline.catalogue.codes import VITAL_SIGNS
from wardline.ml import (
    datasets,
    evaluation,
    fever,
    node_tables,
    queries,
    splits,
    training,
)
from wardline.ml.boosting import (
    BoostingParams,
    Classifier,
    fit_classifier,
    fit_classifiers,
)
from wardline.ml.node_scoring import score_with_nodes
from wardline.ml.onnx_scoring import score_with_onnx
from wardline.session import run_concurrently

FAST_BOOSTING_PARAMS = BoostingParams(
    trees=2, depth=3, step=0.5, bins=8, min_leaf_rows=1, min_category_rows=2
)


def compute_auc(rows, label_col="admitted"):
    pdf = pd.DataFrame([row.asDict() for row in rows])
    positive_ranks = pdf.probability.rank()[pdf[label_col] == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(pdf) - len(positive_ranks)
    )


def is_about_30_percent(flags):
    return abs(sum(flags) - 0.3 * len(flags)) <= 2 * math.sqrt(len(flags))


def assert_nodes_match_predictions(nodes, scored_rows):
    """Assert that traversing the exported trees reproduces each class probability and prediction."""
    nodes_by_id = {node.node_id: node for node in nodes}
    root_ids = nodes_by_id.keys() - {
        child_id for node in nodes for child_id in (node.left_id, node.right_id)
    }
    assert len(nodes_by_id) == len(nodes) and len(root_ids) == len(
        {node.tree_id for node in nodes}
    )
    for row in scored_rows:
        scores = Counter()
        for node in map(nodes_by_id.get, root_ids):
            while node.leaf_value is None:
                value = row[node.feature]
                if pd.isna(value):
                    goes_left = node.missing_left
                elif isinstance(value, str):
                    goes_left = value in node.left_values
                else:
                    goes_left = float(value) <= node.threshold
                node = nodes_by_id[node.left_id if goes_left else node.right_id]
            scores[node.class_label] += node.leaf_value
        exp_scores = {label: math.exp(score) for label, score in sorted(scores.items())}
        assert (
            abs(
                row.probability - exp_scores[row.class_label] / sum(exp_scores.values())
            )
            < 1e-9
        )
        assert row.is_predicted == (
            row.class_label == max(exp_scores, key=exp_scores.get)
        )


class TestSplits:
    def test_splits_are_disjoint_complete_and_independent_of_partitioning(self, spark):
        train_df, test_df = splits.split(spark.range(2000), ["id"])
        assert_same_rows(train_df.union(test_df), spark.range(2000))
        assert_same_rows(
            splits.split(spark.range(2000).repartition(5), ["id"])[1], test_df
        )
        assert (
            not splits.split(spark.range(2000), ["id"], seed=1)[1]
            .subtract(test_df)
            .isEmpty()
        )

    def test_duplicate_rows_without_key_are_sampled_independently(self, spark):
        flagged_df = splits.with_test_flag(
            spark.range(3000).selectExpr("37.0 AS temperature")
        )
        assert is_about_30_percent([row.is_test for row in flagged_df.collect()])

    def test_split_ratio_holds_within_each_year(self, spark, sample_folder):
        visits_df = Warehouse.in_folder(spark, sample_folder).visits
        flagged_df = queries.train_test_split(spark, sample_folder)
        rows = flagged_df.join(visits_df, "encounter_num").collect()
        flags_by_year = defaultdict(list)
        for row in rows:
            flags_by_year[row.start_date and row.start_date.year].append(row.is_test)
        assert len(rows) == visits_df.count()
        assert all(map(is_about_30_percent, flags_by_year.values()))

    def test_ratio_must_be_between_zero_and_one_inclusive(self, spark):
        assert [df.count() for df in splits.split(spark.range(99), ["id"], 0)] == [
            99,
            0,
        ]
        assert [df.count() for df in splits.split(spark.range(99), ["id"], 1)] == [
            0,
            99,
        ]
        with pytest.raises(ValueError, match="between 0 and 1"):
            splits.split(spark.range(99), test_ratio=30)


class TestClassifier:
    COLUMNS = "id long, `heart.rate` double, ward string, outcome int"

    @staticmethod
    def train(df, **options):
        return training.train(
            df, "outcome", keys=["id"], boosting=FAST_BOOSTING_PARAMS, **options
        )

    @pytest.fixture
    def rows(self, spark):
        """Rows labelled 1 for a missing heart rate or ward b, with far more rare wards than bins."""
        rng, rows = Random(5), []
        for row_id in range(600):
            heart_rate = rng.choice([None, math.nan, 60.0, 80.0, 1e15])
            ward = rng.choice(["a", "b", "c", None, f"rare{row_id}"])
            rows.append(
                (
                    row_id,
                    heart_rate,
                    ward,
                    int(heart_rate is None or math.isnan(heart_rate) or ward == "b"),
                )
            )
        return table(spark, self.COLUMNS, rows)

    def test_missing_value_and_category_handling_persists_after_reload(
        self, spark, rows, tmp_path
    ):
        unlabelled_df = table(spark, self.COLUMNS, [(-1, 70.0, "never seen", None)])
        df = rows.union(unlabelled_df)
        model, _ = self.train(df, model_path=tmp_path)
        assert model.features == ["heart.rate", "ward"]
        assert training.accuracy(model, df) == 1
        assert model.score(unlabelled_df).first().prediction == 0
        assert math.isclose(sum(model.importances().values()), 1)
        expected_df = model.score(df).select("id", "probability")
        assert_same_rows(
            training.predict(spark, tmp_path, df).select(expected_df.columns),
            expected_df,
        )
        assert (
            PipelineModel.load(str(tmp_path / "pipeline")).transform(df).count() == 601
        )

    def test_no_leakage_from_test_set(self, rows):
        corrupted_df = splits.with_test_flag(rows, ["id"]).selectExpr(
            "id",
            "`heart.rate`",
            "if(is_test, 'leak', ward) AS ward",
            "if(is_test, 1 - outcome, outcome) AS outcome",
        )
        training_results = map(self.train, (rows, corrupted_df))
        assert_same_rows(
            *(
                model.score(corrupted_df).select("id", "probability")
                for model, _ in training_results
            )
        )

    def test_class_labels_are_saved_with_model(self, spark, tmp_path):
        labels = ["low", "it's middling", "high"]
        df = table(
            spark, "x int, level string", [(x % 3, labels[x % 3]) for x in range(60)]
        )
        fit_classifier(df, "level", boosting=FAST_BOOSTING_PARAMS).save(spark, tmp_path)
        scored_df = training.predict(
            spark, tmp_path, [{"x": x} for x in (0, 1, 2, None)]
        )
        assert_same_rows(
            scored_df.drop("probabilities"), [*enumerate(labels), (None, "low")]
        )
        assert all(
            row.probabilities[row.prediction] > 0.8 for row in scored_df.collect()
        )
        with pytest.raises(ValueError, match="0/1 label"):
            node_tables.export_nodes(spark, tmp_path)

    def test_learns_rarest_of_300_frequent_categories(self, spark):
        ward_rows = [
            (f"w{n}", int(n == 299)) for n in range(300) for _ in range(40 + 299 - n)
        ]
        df = table(spark, "ward string, outcome int", ward_rows)
        model = fit_classifier(df, "outcome", boosting=BoostingParams(trees=1))
        assert training.accuracy(model, df) == 1
        with pytest.raises(ValueError, match="ward has more than 299 categories"):
            fit_classifier(df, "outcome", boosting=BoostingParams(max_categories=299))

    def test_enforces_min_leaf_rows_on_small_dataset(self, spark):
        df = table(spark, "x int, y int", [(0, 0)] * 40 + [(1, 1)] * 19)
        split_model, unsplit_model = fit_classifiers(
            df,
            "y",
            None,
            [BoostingParams(trees=1, min_leaf_rows=size) for size in (19, 20)],
        )
        assert split_model.importances() == {"x": 1}
        with pytest.raises(ValueError, match="no tree has a split"):
            unsplit_model.importances()

    @pytest.mark.parametrize(
        "label",
        ["outcome", "if(outcome = 1, 'yes', 'no')", "if(ward = 'a', 2, outcome)"],
    )
    def test_exported_nodes_reproduce_class_probabilities(
        self, spark, rows, store, label
    ):
        path = store.path("model")
        self.train(rows.withColumn("outcome", F.expr(label)), model_path=path)
        nodes = node_tables.publish_classifiers({"wards": path}, store).collect()
        unseen_df = table(
            spark, self.COLUMNS, [(-1, 70.0, "never seen", 0), (-2, None, "?", 0)]
        )
        unlabelled_df = rows.union(unseen_df).drop("outcome")
        scored_df = Classifier.load(spark, path).class_probabilities(unlabelled_df)
        assert_nodes_match_predictions(nodes, scored_df.collect())

    def test_fits_with_constant_label_and_all_null_features(self, spark):
        df = table(spark, "x double, note string, y int", [(None, None, 0)] * 3)
        assert (
            training.accuracy(
                fit_classifier(df, "y", boosting=FAST_BOOSTING_PARAMS), df
            )
            == 1
        )

    def test_rejects_invalid_training_input_and_missing_model(
        self, spark, rows, tmp_path
    ):
        with pytest.raises(ValueError, match="shoe_size"):
            fit_classifier(rows, "outcome", ["shoe_size"])
        with pytest.raises(ValueError, match="no rows"):
            fit_classifier(rows.where("id < 0"), "outcome")
        with pytest.raises(ValueError, match="more than 64 classes"):
            fit_classifier(rows, "id")
        with pytest.raises(FileNotFoundError):
            Classifier.load(spark, tmp_path)


class TestFeverModel:
    @pytest.fixture(scope="class")
    @classmethod
    def trained(cls, spark, sample_folder, tmp_path_factory):
        path = str(tmp_path_factory.mktemp("fever"))
        return path, queries.fever_train_job(spark, sample_folder, path).collect()

    def test_scores_all_rows_and_is_accurate_on_test_set(
        self, spark, sample_folder, trained
    ):
        _, rows = trained
        assert_same_rows(
            [row[:2] for row in rows], queries.fever_dataset(spark, sample_folder)
        )
        assert is_about_30_percent([row.is_test for row in rows])
        assert (
            np.mean([row.prediction == row.has_fever for row in rows if row.is_test])
            >= 0.98
        )

    def test_learns_threshold_when_outliers_outnumber_bins(self, spark):
        readings_df = spark.range(100_000).selectExpr(
            "if(id < 3000, id / 7, 35 + id % 61 / 10) AS t"
        )
        train_df = readings_df.selectExpr("t", "int(t >= 38) AS has_fever")
        model = fit_classifier(train_df, "has_fever", boosting=fever.BOOSTING_PARAMS)
        scored_df = model.score(table(spark, "t double", [(37.9,), (38.0,)]))
        assert_same_rows(scored_df.drop("probability"), [(37.9, 0), (38.0, 1)])

    def test_saved_model_scores_facts_and_inline_values(self, odd_warehouse, trained):
        inline_values = [36.0, 37.0, 38.0, 39.0, 35.0]
        rows = fever.score_temperatures(
            odd_warehouse.facts, trained[0], inline_values
        ).collect()
        inline_predictions = {
            row.temperature_celsius: row.prediction
            for row in rows
            if row.source == "inline"
        }
        assert [inline_predictions[value] for value in inline_values] == [0, 0, 1, 1, 0]
        assert any(row.temperature_celsius is None for row in rows)
        assert all(0 <= row.probability <= 1 for row in rows)

    def test_exported_nodes_reproduce_model_probability(self, spark, trained, store):
        node_tables.publish_nodes(trained[0], store)
        nodes = {
            n.node_id: n for n in node_tables.publish_nodes(trained[0], store).collect()
        }
        child_ids = [
            c for n in nodes.values() for c in (n.left_id, n.right_id) if c is not None
        ]
        roots = [node for node in nodes.values() if node.node_id not in child_ids]
        assert len(nodes) == store.read(node_tables.EXPORTED_NODES_TABLE).count()
        assert len(roots) == len(nodes) - len(child_ids) == fever.BOOSTING_PARAMS.trees

        def get_leaf_value(node, value):
            if node.leaf_value is not None:
                return node.leaf_value
            return get_leaf_value(
                nodes[node.left_id if value <= node.threshold else node.right_id], value
            )

        thresholds = [
            n.threshold for n in nodes.values() if n.feature == "temperature_celsius"
        ]
        inputs = [
            {"temperature_celsius": v} for v in (-1e9, 36.6, 38.0, 1e9, *thresholds)
        ]
        for value, probability, _ in training.predict(
            spark, trained[0], inputs
        ).collect():
            margin = sum(get_leaf_value(root, value) for root in roots)
            assert probability == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)

    def test_named_export_matches_model_scores_including_null_input(
        self, spark, trained, store
    ):
        values = [(0, None), (1, 36.6), (2, 38.0)]
        df = table(spark, "id int, temperature_celsius double", values)
        nodes_df = node_tables.publish_nodes(trained[0], store, "fever")
        node_scores_df = score_with_nodes(df, nodes_df, ["temperature_celsius"]).drop(
            "model_name"
        )
        model_scores_df = training.predict(spark, trained[0], df)
        assert_same_rows(node_scores_df, model_scores_df.select(node_scores_df.columns))


class TestClinicalModels:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, sample_folder, tmp_path_factory):
        """Collect all job outputs concurrently, since they mostly wait on small Spark jobs."""
        tuned_path = str(tmp_path_factory.mktemp("tuned"))
        paths = {
            name: str(tmp_path_factory.mktemp(name)) for name in ("admission", "triage")
        }
        jobs = {
            "tuning": partial(queries.admission_model_tuning, model_path=tuned_path),
            "visits": queries.admission_dataset,
            "admission": partial(
                queries.admission_model, model_path=paths["admission"]
            ),
            "sites": queries.admission_site_validation,
            "importance": queries.admission_feature_importance,
            "triage": partial(queries.triage_model, model_path=paths["triage"]),
        }
        outputs = run_concurrently(
            spark, lambda job: job(spark, sample_folder).collect(), jobs.values()
        )
        return SimpleNamespace(
            tuned_path=tuned_path, paths=paths, **dict(zip(jobs, outputs))
        )

    def test_predicts_admission_on_held_out_visits(self, results):
        rows, visits = results.admission, results.visits
        assert_same_rows(
            [r[:2] for r in rows], [(v.encounter_num, v.admitted) for v in visits]
        )
        assert is_about_30_percent([row.is_test for row in rows])
        assert all(row.prediction == (row.probability > 0.5) for row in rows)
        assert compute_auc([row for row in rows if row.is_test]) >= 0.62

    def test_predicts_admission_at_held_out_sites(self, results):
        rows, visits = results.sites, results.visits
        fold_assignments = {(row.site, row.fold) for row in rows}
        fold_sizes = Counter(fold for _, fold in fold_assignments)
        assert len(rows) == len(visits)
        assert len(fold_assignments) == len({visit.site for visit in visits})
        assert (
            fold_sizes.keys() == {1, 2, 3}
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
        assert compute_auc(rows) >= 0.62

    def test_triage_has_higher_feature_importance_than_sex(self, results):
        rows = sorted(results.importance, key=lambda row: row.place)
        importances = {row.feature: row.importance for row in rows}
        assert importances.keys() == set(datasets.ADMISSION_FEATURES)
        assert list(importances.values()) == sorted(importances.values(), reverse=True)
        assert (
            math.isclose(sum(importances.values()), 1)
            and importances["triage"] > importances["sex_cd"]
        )

    def test_tuning_saves_best_candidate(self, spark, results):
        rows, visits = results.tuning, results.visits
        [best] = [row for row in rows if row.is_best]
        assert sorted(row[:2] for row in rows) == [(3, 10), (3, 30), (5, 10), (5, 30)]
        assert all(row.rows_scored == len(visits) for row in rows)
        assert best.mean_auc == max(row.mean_auc for row in rows) >= 0.62
        [saved_ensemble] = Classifier.load(spark, results.tuned_path).ensembles
        assert (saved_ensemble.getMaxDepth(), saved_ensemble.getNumTrees) == best[:2]

    def test_triage_model_beats_majority_class_baseline(self, results):
        rows = results.triage
        [(majority_class, _)] = Counter(
            row.triage for row in rows if not row.is_test
        ).most_common(1)
        test_rows = [row for row in rows if row.is_test]
        assert {row.predicted_triage for row in rows} <= set(queries.TRIAGE_LEVELS)
        correct_count = sum(row.triage == row.predicted_triage for row in test_rows)
        assert correct_count > sum(row.triage == majority_class for row in test_rows)

    def test_triage_brier_score_beats_class_prior_baseline(
        self, spark, sample_folder, results
    ):
        probabilities_df = queries.class_probability_job(
            spark, sample_folder, results.paths["triage"]
        )
        pdf = probabilities_df.toPandas()
        totals = pdf.groupby("encounter_num")[["probability", "is_predicted"]].sum()
        assert len(pdf) == 5 * len(results.visits) and np.allclose(totals, 1)
        pdf = pdf[pdf.triage.isin(queries.TRIAGE_LEVELS)]
        y_true = pdf.triage == pdf.class_label
        priors = y_true.groupby(pdf.class_label).transform("mean")
        assert ((pdf.probability - y_true) ** 2).mean() < 0.9 * (
            (priors - y_true) ** 2
        ).mean()

    def test_exported_nodes_match_predictions_of_both_models(
        self, spark, sample_folder, odd_folder, results
    ):
        nodes = queries.classifier_export_job(
            spark, sample_folder, results.paths
        ).collect()
        sample_df, edge_case_df = (
            queries.admission_dataset(spark, f) for f in (sample_folder, odd_folder)
        )
        df = spark.createDataFrame(sample_df.limit(200).union(edge_case_df).toArrow())
        for name, path in results.paths.items():
            scored_rows = Classifier.load(spark, path).class_probabilities(df).collect()
            assert_nodes_match_predictions(
                [node for node in nodes if node.model_name == name], scored_rows
            )


class TestEvaluation:
    def test_auc_counts_ties_as_half_and_is_null_for_single_class(self, spark):
        schema = "site string, probability double, prediction int, outcome int"
        rows = [("a", 0.2, 0, 0), ("a", 0.6, 1, 0), ("a", 0.6, 1, 1), ("b", 0.5, 0, 1)]
        metrics_df = evaluation.compute_performance_metrics(
            table(spark, schema, rows), ["site"], "outcome"
        )
        expected = [("a", 3, 1, 1, 1, 0.75, 0.56 / 3), ("b", 1, 1, 0, 0, None, 0.25)]
        assert_same_rows(metrics_df, expected)


class TestSuppliedModels:
    def test_node_table_too_large_to_broadcast_gives_same_scores(self, odd_warehouse):
        visits_df = datasets.get_vitals_and_outcome(
            odd_warehouse.facts, odd_warehouse.visits
        )
        args = (visits_df, odd_warehouse.model_nodes, list(VITAL_SIGNS))
        chunked_scores_df = score_with_nodes(*args, max_nodes=4)
        assert_same_rows(chunked_scores_df, score_with_nodes(*args))

    def test_rejects_node_table_with_cycle(self, spark):
        links = [(1, 2, 3), (2, 2, 3)]
        nodes = [
            (node_id, "m", 1, "id", 0.0, True, left_id, right_id, None)
            for node_id, left_id, right_id in links
        ]
        with pytest.raises(ValueError, match="several parents"):
            score_with_nodes(spark.range(1), table(spark, "model_nodes", nodes), [])

    def test_onnx_scores_match_direct_inference(self, spark):
        """The example model requires a fixed batch size of three rows with two features each."""
        path = get_example("logreg_iris.onnx")
        rng = Random(6)
        values = [(rng.uniform(4, 8), rng.uniform(2, 5)) for _ in range(20)]
        df = table(spark, "length double, width double", values).repartition(3)
        session = onnxruntime.InferenceSession(path, providers=["CPUExecutionProvider"])
        scored_rows = score_with_onnx(df, path, df.columns).collect()
        assert sorted(row[:2] for row in scored_rows) == sorted(values)
        for length, width, scores in scored_rows:
            batch = {session.get_inputs()[0].name: np.float32([[length, width]] * 3)}
            assert scores == pytest.approx(
                list(session.run(None, batch)[-1][0].values())
            )

    def test_onnx_files_with_same_name_do_not_collide_even_if_overwritten(
        self, spark, tmp_path
    ):
        df = table(spark, "length double, width double", [(5.0, 3.0)])

        def copy_and_score(example_name, subdir):
            path = tmp_path / subdir / "model.onnx"
            path.parent.mkdir(exist_ok=True)
            shutil.copyfile(get_example(example_name), path)
            return score_with_onnx(df, path, df.columns)

        original_df = copy_and_score("logreg_iris.onnx", "a")
        other_df = copy_and_score("mul_1.onnx", "b")
        overwritten_df = copy_and_score("mul_1.onnx", "a")
        assert sum(original_df.first().scores) == pytest.approx(1)
        assert other_df.first().scores == overwritten_df.first().scores == [5.0, 6.0]

    def test_onnx_inputs_are_matched_by_name_with_positional_fallback(
        self, spark, tmp_path
    ):
        # Minimal test model that takes inputs a and b and computes a - b.
        model_hex = """
            08083a650a0e0a01610a0162120164220353756212087374616e642d696e5a170a016112120a100801120c0a
            061204726f77730a0208015a170a016212120a100801120c0a061204726f77730a02080162170a016412120a
            100801120c0a061204726f77730a0208014202100d"""
        path = tmp_path / "model.onnx"
        path.write_bytes(bytes.fromhex(model_hex))
        df = spark.range(1).selectExpr("5 AS a", "2 AS b", "7 AS c")
        assert score_with_onnx(df, path, ["b", "a"]).first().scores == [3]
        assert score_with_onnx(df, path, ["b", "c"]).first().scores == [-5]
