import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridmorrow.llm import mixing
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_records

SOURCES = "source string, source_size long, weight double"
TARGETS_SCHEMA = "source string, source_size long, target double"


def cap_and_redistribute(sources: list[tuple], share: float) -> dict:
    """Compute reference targets by iteratively capping sources at three epochs and redistributing the excess."""
    targets = {name: 0.0 for name, _, _ in sources}
    remaining, uncapped = share * sum(size for _, size, _ in sources), [
        source for source in sources if source[2]
    ]
    while uncapped:
        total_weight = sum(weight for _, _, weight in uncapped)
        targets |= {
            name: min(remaining * weight / total_weight, 3 * size)
            for name, size, weight in uncapped
        }
        capped = [
            source
            for source in uncapped
            if remaining * source[2] / total_weight > 3 * source[1]
        ]
        remaining -= sum(3 * size for _, size, _ in capped)
        uncapped = (
            [source for source in uncapped if source not in capped] if capped else []
        )
    return targets


@pytest.mark.parametrize("share", [1.0, 2.5, 4.0])
def test_targets_are_capped_and_excess_is_redistributed(spark, share):
    rng = random.Random(5)
    sources = [
        (f"s{n}", int(10 ** rng.uniform(0, 4)), float(n % 3 + 1)) for n in range(25)
    ]
    sources += [
        (None, 50, 2.0),
        ("tie", 50, 2.0),
        ("empty", 0, 1.0),
        ("off", 90, 0.0),
        ("unset", 9, None),
    ]
    result = mixing.compute_source_targets(
        make_df(spark, SOURCES, sources), share
    ).collect()
    assert {row.source: row.target for row in result} == pytest.approx(
        cap_and_redistribute(sources, share)
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = make_df(
        spark, "source string", [(name,) for name in (None, "a", "é", "B", "")]
    )
    result = mixing.with_cyclic_weights(sources, (1, 2, 3)).collect()
    assert dict(result) == {"": 1, "B": 2, "a": 3, "é": 1, None: 2}


def test_samples_full_epochs_then_fills_remainder_by_smallest_key(spark, either_join):
    rows = [
        (n, prose(n, 1 + n % 40), None, ["hot", "hot", "small", None][n % 4])
        for n in range(200)
    ]
    rows += [
        rows[0],
        (None, prose(1, 9), None, "small"),
        (201, None, None, "hot"),
        (202, "", None, "void"),
    ]
    rows += [
        (203, prose(2, 100_000), None, "long"),
        (204, "left out", None, "unplanned"),
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    epochs = {"hot": 0.4, "small": 2.6, None: 3.0, "void": 1.0, "long": 1.2}
    targets = make_df(
        spark,
        TARGETS_SCHEMA,
        [(name, sizes[name], epochs[name] * sizes[name]) for name in epochs],
    )
    docs = with_conflicting_columns(documents(spark, rows))
    attributes = mixing.sampling_attributes()
    docs = docs.withColumn("order", attributes["key"])
    plan = mixing.plan_mixture(
        docs.select(attributes.alias("terms")).select("terms.*"), targets
    )
    assigned_df = mixing.assign_copy_counts(docs, attributes, plan)
    result = collect_records(
        assigned_df.select("row.doc_id", "row.source", "row.order", "size", "copies"),
        "order",
    )
    assert len(result) == len(rows)
    assert all(row["copies"] == 0 for row in result if row["doc_id"] in (201, 202, 204))
    for name in ("hot", "small", None, "long"):
        source_rows = [row for row in result if row["source"] == name and row["size"]]
        copies = [row["copies"] for row in source_rows]
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            copies == sorted(copies, reverse=True)
            and copies[0] - 1 <= int(epochs[name]) == copies[-1]
        )
        assert (
            abs(sampled_size - epochs[name] * sizes[name])
            <= max(row["size"] for row in source_rows) / 2
        )
    mixture = mixing.explode_copies(assigned_df).collect()
    expected = Counter(
        (row["doc_id"], epoch) for row in result for epoch in range(row["copies"])
    )
    assert Counter((row.doc_id, row.epoch) for row in mixture) == expected
    assert all(
        mixture[0][name] == name for name in CONFLICTING_COLUMNS if name != "epoch"
    )


def test_copy_counts_match_sequential_scan_of_sorted_keys_per_source(spark):
    rng = random.Random(8)
    targets = {"a": 1234.5, "b": 5000.0, None: 10.0}
    rows = [
        (rng.choice(list(targets)), rng.randint(1, 60), rng.expovariate(1))
        for _ in range(200)
    ]
    expected = {}
    sizes = {
        name: sum(size for source, size, _ in rows if source == name)
        for name in targets
    }
    for name, target in targets.items():
        epochs, remaining = divmod(target, sizes[name])
        for key, size in sorted(
            (key, size) for source, size, key in rows if source == name
        ):
            expected[key] = epochs + (abs(remaining - size) < abs(remaining))
            remaining -= size
    attributes_df = make_df(spark, "source string, size long, key double", rows)
    plan = mixing.plan_mixture(
        attributes_df,
        make_df(spark, TARGETS_SCHEMA, [(n, sizes[n], targets[n]) for n in targets]),
    )
    assigned_df = mixing.assign_copy_counts(
        attributes_df, F.struct("source", "size", "key"), plan
    )
    assert dict(assigned_df.select("row.key", "copies").collect()) == expected


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text")
    )
    weight = F.when(F.col("doc_id") % 4 == 0, 8.0).when(F.col("doc_id") % 4 < 3, 1.0)
    sample = (
        docs.orderBy(
            mixing.sampling_attributes(source_col="text", weight=weight)["key"]
        )
        .limit(500)
        .collect()
    )
    group_counts = Counter(row.doc_id % 4 for row in sample)
    assert (
        group_counts[0] / 500 == pytest.approx(0.8, abs=0.06) and group_counts[3] == 0
    )


def test_repetitive_texts_are_downweighted_by_default(spark):
    docs = documents(spark, [prose(1, 100), "buy now " * 50, "$$$ ### 123 a"])
    weight = (
        mixing.sampling_attributes(weight=F.lit(1))["key"]
        / mixing.sampling_attributes()["key"]
    )
    prose_weight, repetitive_weight, symbol_weight = (
        row["w"] for row in collect_records(docs.withColumn("w", weight), "doc_id")
    )
    assert (
        prose_weight > 0.9
        and repetitive_weight < 0.1
        and symbol_weight == pytest.approx(0.1)
    )


def test_empty_input_returns_empty_mixture(spark):
    docs = documents(spark, [])
    attributes = mixing.sampling_attributes()
    attributes_df = docs.select(attributes.alias("terms")).select("terms.*")
    targets = mixing.compute_source_targets(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(attributes_df), (1,))
    )
    assert mixing.assign_copy_counts(
        docs, attributes, mixing.plan_mixture(attributes_df, targets)
    ).isEmpty()
