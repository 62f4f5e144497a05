"""Tests for the generic operators against brute-force reference implementations."""

from collections import defaultdict, deque
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.rows import make_fact, facts, table
from tests.settings import session_settings
from wardline.masterdata.identity import find_patients_linked_to_blocked
from wardline.operators import graphs
from wardline.operators.grouping import repeat_rows, with_group_aggregates
from wardline.operators.intervals import with_max_covering_value
from wardline.operators.joins import filter_to_key_range, skew_safe_join
from wardline.operators.ordered import (
    RunningAggregate,
    compute_exact_quantiles,
    with_position,
    with_running_aggregates,
)
from wardline.operators.pivot import Feature, pivot_facts
from wardline.operators.selectors import ANY, coded, select_facts
from wardline.sources.scratch import materialize


def random_skewed_key(rng):
    return rng.choice(["hot"] * 6 + [None, "a", "b", f"own{rng.random()}"])


class TestPivot:
    def test_selectors_combine_code_provider_and_modifier(self, spark):
        facts_df = facts(
            spark,
            make_fact("A:1", 1),
            make_fact("A:2", 2),
            make_fact("A:1", 3, modifier="note"),
            make_fact("B", 4, provider="P21", modifier="side:L"),
            make_fact("B", 5, provider="P21", modifier="side:R"),
            make_fact("B", 6, modifier="side:L"),
        )
        selectors = [
            coded("A%", except_code="A:2"),
            coded("B", provider="P21", modifier="side:%", except_modifier="side:R"),
        ]
        assert_same_rows(
            select_facts(facts_df, selectors).select("encounter_num"), [(1,), (4,)]
        )

    def test_each_precedence_level_overrides_lower_levels(self, spark):
        levels = [
            ("modifier", "z", "@"),
            ("start", None, "1999-01-01"),
            ("instance", 9, 10),
            ("code", "X:1", "X:2"),
            ("provider", "@", "P21"),
            ("number", None, -5),
        ]
        rows = []
        for deciding_level in range(len(levels)):
            for text in ("winner", "worse"):
                fact_kwargs = {"encounter": deciding_level, "text": text}
                for level, (name, low, high) in enumerate(levels):
                    is_high = level < deciding_level or (level == deciding_level) == (
                        text == "winner"
                    )
                    fact_kwargs[name] = high if is_high else low
                rows.append(make_fact(**fact_kwargs))
        selector = coded("X%", modifier=ANY)
        features = [
            Feature("number", selector, "nval_num"),
            Feature("text", selector, "tval_char"),
        ]
        pivoted_df = pivot_facts(facts(spark, *rows), features).select(
            "encounter_num", "text"
        )
        assert_same_rows(
            pivoted_df, [(level, "winner") for level in range(len(levels))]
        )

    def test_selects_latest_fact_even_if_value_is_null(self, spark):
        rows = [
            make_fact("HR", start="2023-01-01", number=80),
            make_fact("HR", start="2023-01-02"),
        ]
        pulse = Feature("pulse", coded("HR"), "nval_num")
        assert_same_rows(pivot_facts(facts(spark, *rows), [pulse]), [(1, None)])


class TestJoinsAndGroups:
    @pytest.mark.parametrize(
        ("how", "expected"),
        [
            ("left", [(1, "one"), (1, "one"), (2, None), (None, "none")]),
            ("inner", [(1, "one"), (1, "one"), (None, "none")]),
            ("left_semi", [(1,), (1,), (None,)]),
            ("left_anti", [(2,)]),
        ],
    )
    def test_skew_safe_join_preserves_duplicates_and_matches_null_keys(
        self, spark, how, expected
    ):
        df = table(spark, "k long", [(1,), (1,), (2,), (None,)])
        lookup_df = table(
            spark, "k long, name string", [(1, "one"), (None, "none"), (3, "three")]
        )
        assert_same_rows(skew_safe_join(df, lookup_df, ["k"], how), expected)

    @pytest.mark.parametrize(("wanted", "kept"), [([2, 5], [2, 3, 4, 5]), ([], [])])
    def test_key_range_filter_keeps_rows_between_min_and_max_key(
        self, spark, wanted, kept
    ):
        keys_df = table(spark, "id long", [(key,) for key in wanted])
        assert_same_rows(
            filter_to_key_range(spark.range(9), keys_df, "id"), [(k,) for k in kept]
        )

    def test_group_aggregates_treat_null_as_a_group(self, spark):
        df = table(spark, "g string, v int", [("a", 1), (None, 2), (None, 3)])
        totals_df = with_group_aggregates(df, ["g"], total="sum(v)")
        assert_same_rows(totals_df, [("a", 1, 1), (None, 2, 5), (None, 3, 5)])

    def test_repeat_rows_distributes_copies_across_partitions(self, spark):
        repeat_counts = {"none": 0, "once": 1, "chunk": 10_000, "many": 200_001}
        repeated_df = repeat_rows(
            table(spark, "name string, n long", repeat_counts.items()), "n"
        )
        assert_same_rows(
            repeated_df.groupBy("name").count(),
            [row for row in repeat_counts.items() if row[1]],
        )
        partitions_df = repeated_df.selectExpr(
            "name", "spark_partition_id()"
        ).distinct()
        assert partitions_df.filter("name = 'many'").count() > 3

    def test_repeat_rows_numbers_copies_across_chunks(self, spark):
        repeated_df = repeat_rows(
            table(spark, "name string, n long", [("a", 10_002)]), "n", "copy"
        )
        assert repeated_df.columns == ["name", "copy"]
        assert sorted(row.copy for row in repeated_df.collect()) == list(
            range(1, 10_003)
        )


class TestOrdered:
    @pytest.mark.parametrize("descending", [False, True])
    def test_running_aggregates_continue_across_partitions(self, spark, descending):
        rng = Random(1)
        rows = [
            (random_skewed_key(rng), i, rng.choice([None, *range(99)]))
            for i in range(900)
        ]
        expected, seen_by_group = [], defaultdict(list)
        for group, order, value in rows[:: -1 if descending else 1]:
            seen = seen_by_group[group]
            min_max = min(seen, default=None), max(seen, default=None)
            expected.append((group, order, value, sum(seen), *min_max))
            seen += [] if value is None else [value]
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            result = with_running_aggregates(
                table(spark, "g string, o int, v int", rows),
                ["g"],
                ["o"],
                descending=descending,
                total=RunningAggregate("sum", "v"),
                lowest=RunningAggregate("min", "v"),
                highest=RunningAggregate("max", "v"),
            )
        assert_same_rows(result, expected)

    def test_positions_are_global_without_group_keys(self, spark):
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            numbered_df = with_position(spark.range(0, 3000, 3), [], ["id"])
        assert_same_rows(numbered_df, [(3 * i, i) for i in range(1000)])

    def test_quantiles_interpolate_like_numpy(self, spark):
        rng = Random(2)
        rows = [
            (random_skewed_key(rng), rng.choice([None, *range(-9, 60)]))
            for _ in range(400)
        ]
        values = defaultdict(list)
        for group, value in (row for row in rows if row[1] is not None):
            values[group].append(value)
        quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
        result = compute_exact_quantiles(
            table(spark, "g string, v long", rows), ["g"], "v", **quantiles
        )
        probabilities = list(quantiles.values())
        assert_same_rows(
            result,
            [(g, len(v), *np.quantile(v, probabilities)) for g, v in values.items()],
        )


class TestIntervals:
    @pytest.mark.parametrize("longest", [3, 40, 400])
    def test_each_point_gets_max_value_of_covering_intervals(self, spark, longest):
        rng = Random(longest)
        points = [
            (random_skewed_key(rng), rng.randrange(300), i % 2) for i in range(500)
        ]
        intervals = []
        for _ in range(200):
            start = rng.randrange(300)
            end = None if rng.random() < 0.01 else start + rng.randrange(-1, longest)
            intervals.append((random_skewed_key(rng), start, end, rng.randrange(1000)))

        def get_expected_max(key, time):
            started = (
                rest for k, start, *rest in intervals if k == key and start <= time
            )
            return max(
                (value for end, value in started if end is None or time < end),
                default=None,
            )

        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            result = with_max_covering_value(
                table(spark, "k string, t int, tag int", points),
                table(spark, "k string, s int, e int, v int", intervals),
                key="k",
                at="t",
                start="s",
                end="e",
                value="v",
            )
        assert_same_rows(
            result, [(k, t, tag, get_expected_max(k, t)) for k, t, tag in set(points)]
        )


def shortest_distances(adjacency, source):
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for target in adjacency[node] - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for node, neighbor in edges:
        adjacency[node].add(neighbor)
        adjacency[neighbor].add(node)
    return adjacency


@pytest.fixture
def passes(monkeypatch):
    """Record the labels of the scratch tables that the graph operators materialize."""
    labels = []

    def materialize_spy(df, label):
        labels.append(label)
        return materialize(df, label)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return labels


@pytest.fixture(scope="module")
def links():
    """Return edges for shuffled and sorted chains, two cycles, a star, a sparse graph, a self-loop and duplicates."""
    rng = Random(3)
    return [
        *pairwise(rng.sample(range(1000), 1000)),
        *pairwise(range(1000, 1500)),
        *pairwise([*range(2000, 2031), 2000]),
        *pairwise([*range(2100, 2107), 2100]),
        *((3050, leaf) for leaf in range(3000, 3100)),
        *((rng.randrange(4000, 4040), rng.randrange(4000, 4040)) for _ in range(50)),
        (5000, 5000),
        (1001, 1000),
    ]


class TestGraphs:
    def test_transitive_closure_returns_shortest_distances(self, spark, passes):
        edges = [*pairwise(range(70)), (3, 40), (50, 45), (80, 80), (81, None), (0, 1)]
        adjacency = defaultdict(set)
        for node, target in (edge for edge in edges if None not in edge):
            adjacency[node].add(target)
        expected = [
            (n, t, d)
            for n in list(adjacency)
            for t, d in shortest_distances(adjacency, n).items()
            if d
        ]
        result = graphs.compute_transitive_closure(
            table(spark, "node int, target int", edges)
        )
        assert_same_rows(result, expected)
        assert len(passes) <= 7

    def test_connected_components_converge_quickly_on_long_chains(
        self, spark, links, passes
    ):
        adjacency, expected = build_adjacency_list(links), {}
        for node in sorted(adjacency):
            if node not in expected:
                expected |= dict.fromkeys(shortest_distances(adjacency, node), node)
        result = graphs.find_component_roots(
            table(spark, "node long, other long", links)
        )
        assert_same_rows(
            result, [(node, root) for node, root in expected.items() if node != root]
        )
        assert len(passes) <= 20

    def test_nearest_sources_converge_quickly_on_long_chains(
        self, spark, links, passes
    ):
        adjacency = build_adjacency_list(links)
        sources = [7, 1100, 1104, 2005, 3001, 3002, 4001, 4002, 9999]
        nearest = {}
        for source in sources:
            for node, distance in shortest_distances(adjacency, source).items():
                nearest[node] = min(
                    nearest.get(node, (distance, source)), (distance, source)
                )
        result = graphs.find_nearest_sources(
            table(spark, "node long, other long", links),
            table(spark, "node long", [(source,) for source in sources * 2]),
        )
        assert_same_rows(result, [(node, *label) for node, label in nearest.items()])
        assert len(passes) <= 20

    def test_nearest_sources_on_ladder_graph_with_frequent_label_merges(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(graphs, "_PASSES_PER_MERGE", 2)
        edges = [
            *((n, n + 2) for n in range(10)),
            *((n, n + 1) for n in range(0, 12, 2)),
        ]
        result = graphs.find_nearest_sources(
            table(spark, "node long, other long", edges),
            table(spark, "node long", [(0,)]),
        )
        assert_same_rows(result, [(node, (node + 1) // 2, 0) for node in range(12)])

    def test_patient_chain_with_two_pseudonyms_per_link_converges_quickly(
        self, spark, passes
    ):
        mappings = [
            (n + offset, f"{prefix}{n}")
            for n in range(200)
            for prefix in "ab"
            for offset in (0, 1)
        ]
        blocked_df = table(spark, "patient_num long", [(0,)])
        result = find_patients_linked_to_blocked(
            table(spark, "patient_mapping", mappings), blocked_df
        )
        assert_same_rows(
            result, [(patient_num, patient_num, 0) for patient_num in range(201)]
        )
        assert len(passes) <= 20
