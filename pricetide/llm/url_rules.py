"""Apply URL allowlists and blocklists of any size using a sort-merge range join.

A rule's key is its host with the labels reversed, then ``#``, then its path: ``net.example#/en/``. Each URL gets one key
for its host and one per parent domain. A rule matches the keys it is a prefix of, which form an interval in sort order.
Intervals are either nested or disjoint, so a single stack-based scan finds the innermost rule for every key.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.llm.batches import Batches, Columns, map_partitions
from pricetide.llm.corpus import ascii_lower, sample_by_hash
from pricetide.operators.joins import (
    skew_aware_join,
    materialize_unless_small,
    get_skew_threshold,
    union_tables,
)
from pricetide.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Shared schema for rule keys and URL keys. Only rules have a verdict; only URLs have a page count.
_ENTRY_SCHEMA = "key STRING, tiebreak BIGINT, host STRING, path STRING, pages BIGINT, verdict STRING"
_MATCH_SCHEMA = "host STRING, path STRING, pages BIGINT, rule_host STRING, rule_path STRING, verdict STRING"
# Range boundaries come from sampled keys, which are truncated to bound the size of the sample.
_SAMPLES_PER_RANGE = 20
_MAX_BOUNDARY_LENGTH = 200


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence, then the longer host, then 'block' over 'allow'. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Hosts are compared ignoring ASCII case and paths verbatim, without truncation.

    A URL that is null or has no ``://`` gets an empty host and path. Duplicate pages and null ids are preserved.
    Rules without a host or verdict are ignored, and a null rule path is treated as empty. Other columns are ignored,
    and either input may be empty.
    """
    host, path = (
        f"coalesce(regexp_extract(url, '{_HOST_AND_PATH_PATTERN}', {group}), '')"
        for group in (1, 2)
    )
    urls = pages.select("page_id", *aliased_columns(host=ascii_lower(host), path=path))
    rules = rules.select(
        *aliased_columns(host=ascii_lower("host"), path="coalesce(path, '')"), "verdict"
    )
    rules = rules.filter("host != '' AND verdict IS NOT NULL").groupBy("host", "path")
    rules = materialize(rules.agg(*aliased_columns(verdict="max(verdict)")))
    url_counts = materialize(
        urls.groupBy("host", "path").agg(*aliased_columns(pages="count(*)"))
    )

    matches = map_partitions(
        _range_partition(_url_keys(url_counts, rules), _rule_keys(rules)),
        _match_innermost_rules,
        _MATCH_SCHEMA,
    )
    rule_expr = "concat(rule_host, rule_path)"
    precedence = (
        f"struct(length({rule_expr}), length(rule_host), verdict, {rule_expr} AS rule)"
    )
    # Include skewed URLs even if no rule matches them, so that the join salts them too.
    skewed_urls = url_counts.filter(f"pages > {get_skew_threshold(pages.sparkSession)}")
    best_matches = (
        union_tables(matches, skewed_urls)
        .groupBy("host", "path", "pages")
        .agg(*aliased_columns(best=f"max({precedence})"))
    )
    best_matches = materialize_unless_small(
        best_matches.select("host", "path", "pages", "best.rule", "best.verdict")
    )
    page_verdicts = skew_aware_join(
        urls, best_matches, ["host", "path"], spread_by="page_id", counts="pages"
    )
    return page_verdicts.drop("pages").fillna({"verdict": default})


def _rule_keys(rules: DataFrame) -> DataFrame:
    key_expr = "concat(array_join(reverse(split(host, '[.]')), '.'), '#', path) AS key"
    return rules.selectExpr(
        key_expr, "0L AS tiebreak", "host", "path", "BIGINT(NULL) AS pages", "verdict"
    )


def _url_keys(url_counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Build keys for each URL's host and parent domains, skipping those with too many labels to match any rule."""
    max_depth = rules.selectExpr("coalesce(max(size(split(host, '[.]'))), 1)").first()[
        0
    ]
    with_labels = url_counts.selectExpr("*", "reverse(split(host, '[.]')) AS labels")
    return with_labels.selectExpr(
        "*", f"explode(sequence(1, least(size(labels), {max_depth}))) AS depth"
    ).selectExpr(
        "concat(array_join(slice(labels, 1, depth), '.'), '#', path) AS key",
        "xxhash64(host, path, depth) AS tiebreak",
        "host",
        "path",
        "pages",
        "STRING(NULL) AS verdict",
    )


def _range_partition(url_keys: DataFrame, rule_keys: DataFrame) -> DataFrame:
    """Range-partition and sort the keys, replicating each rule to every partition its interval overlaps.

    Equal keys are ordered by ``tiebreak``, so a key shared by many hosts can span several partitions.
    """
    num_partitions = int(url_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = url_keys.selectExpr(f"left(key, {_MAX_BOUNDARY_LENGTH})", "tiebreak")
    sample = sorted(
        map(
            tuple,
            sample_by_hash(
                sort_keys, "tiebreak", num_partitions * _SAMPLES_PER_RANGE
            ).collect(),
        )
    )
    boundaries = sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    def get_partition_ids(key: str, tiebreak: int, verdict: str | None) -> list[int]:
        key = key[:_MAX_BOUNDARY_LENGTH]
        if verdict is None:
            return [bisect_right(boundaries, (key, tiebreak))]
        first, last = (
            bisect_fn(boundaries, key, key=lambda bound: bound[0][: len(key)])
            for bisect_fn in (bisect_left, bisect_right)
        )
        return list(range(first, last + 1))

    def assign_partitions(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values = (
                batch[name].to_pylist() for name in ("key", "tiebreak", "verdict")
            )
            yield *batch.columns, list(map(get_partition_ids, *values))

    assigned = map_partitions(
        url_keys.unionByName(rule_keys),
        assign_partitions,
        f"{_ENTRY_SCHEMA}, ranges ARRAY<INT>",
    )
    partitioned = assigned.selectExpr(
        "* EXCEPT (ranges)", "explode(ranges) AS range"
    ).repartitionById(len(boundaries) + 1, "range")
    return partitioned.sortWithinPartitions("key", partitioned["verdict"].isNull())


def _match_innermost_rules(batches: Batches) -> Iterator[Columns]:
    """Find the longest-prefix rule for each URL key, using a stack of the rules whose intervals are still open."""
    rule_stack: list[dict] = []
    for batch in batches:
        matched_indices, matched_rules = [], []
        for index, entry in enumerate(
            batch.select(["key", "host", "path", "verdict"]).to_pylist()
        ):
            while rule_stack and not entry["key"].startswith(rule_stack[-1]["key"]):
                rule_stack.pop()
            if entry["verdict"] is not None:
                rule_stack.append(entry)
            elif rule_stack:
                matched_indices.append(index)
                matched_rules.append(rule_stack[-1])
        urls = batch.select(["host", "path", "pages"]).take(
            pa.array(matched_indices, pa.int32())
        )
        yield *urls.columns, *(
            [rule[name] for rule in matched_rules]
            for name in ("host", "path", "verdict")
        )
