"""Filter URLs against allow and block rules using a sort-merge range join.

Reversing the labels of ``www.example.net`` gives ``net.example.www.``, so a host and all its
subdomains share a key prefix and form an interval. These intervals are either nested or disjoint.
URLs and rules are sorted together, and a single scan tracks the open intervals on a stack. The
rules are never broadcast, so the join scales to many millions of hosts.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    make_valid_utf8,
    overlay,
    regexp_extract,
    reverse,
    sequence,
    split,
    substring,
    translate,
)

# Each rule is (host, path, verdict).
CRAWL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
RANGES_PER_PARTITION = 32
MAX_RANGES = 200_000
BOUNDARY_CHARACTERS = 300


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = CRAWL_RULES,
) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules_df = spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    return apply_url_rules(pages, rules_df)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` and ``verdict`` for each page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path continues up to ``?`` or ``#``. A rule (host, path, verdict) matches its host and all
    subdomains when its path is a prefix of the URL path. The longest rule takes precedence. Ties
    are broken by the longer host, then in favor of ``block``. If no rule matches, ``rule`` is null
    and ``default_verdict`` applies.

    A ``url`` that is null or lacks ``://`` has an empty host and path. Duplicate rows and null IDs
    get no special handling, and no other columns are read. Rules without a host or verdict are
    ignored, and a null rule path matches all paths. A task only keeps the rules for the current
    host and its parent domains in memory.
    """
    url = coalesce(make_valid_utf8("url"), lit(""))
    host = translate(
        regexp_extract(url, URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    # Hosts never contain a slash. The salt after it lets one host's pages span multiple ranges.
    salt = F.hex(F.hash("page_id", "url"))
    urls = pages.select(
        concat(_reversed_host_key(host), lit("/"), salt).alias("key"),
        "page_id",
        host.alias("host"),
        regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
    )

    # Derive the range boundaries from a bounded sample of the keys.
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES)
    sample = urls.sample(min(1.0, n_ranges / max(1, pages.count())), seed=0)
    sample = sample.select(substring("key", 1, BOUNDARY_CHARACTERS)).distinct()
    boundaries = sorted(key for (key,) in sample.limit(2 * n_ranges).collect())

    @arrow_udf("int")
    def find_range(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    # Replicate each rule to every range its interval overlaps. "/" sorts directly after ".".
    rule_host = translate("host", ascii_uppercase, ascii_lowercase)
    start = _reversed_host_key(rule_host)
    end = overlay(start, lit("/"), F.length(start))
    intervals = (
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .select(
            start.alias("key"),
            rule_host.alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
            sequence(find_range(start), find_range(end)).alias("range_no"),
        )
        .withColumn("range_no", explode_outer("range_no"))
    )

    sorted_rows = (
        urls.withColumn("range_no", find_range("key"))
        .unionByName(intervals, allowMissingColumns=True)
        .repartition("range_no")
        .sortWithinPartitions("range_no", "key")
    )
    id_type = pages.select("page_id").dtypes[0][1]
    return sorted_rows.mapInArrow(
        _match_sorted_rules,
        f"page_id {id_type}, host string, path string, rule string, verdict string",
    ).fillna({"verdict": default_verdict})


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _match_sorted_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match pages to rules in one pass over key-sorted rows. Rule rows have a non-null verdict."""
    # One entry per open host interval, outermost first: (key, host, verdicts by length and path).
    stack = []
    for batch in batches:
        matched_rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()

            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, {}))
                paths = stack[-1][2].setdefault(len(path), {})
                if paths.get(path) != "block":
                    paths[path] = verdict
                continue

            best_match = ""
            for _, rule_host, paths_by_length in stack:
                for length, paths in paths_by_length.items():
                    if path[:length] in paths and len(rule_host) + length >= len(
                        best_match
                    ):
                        best_match = rule_host + path[:length]
                        verdict = paths[path[:length]]
            matched_rules.append(best_match or None)
            verdicts.append(verdict)

        pages = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        pages = pages.append_column("rule", pa.array(matched_rules, pa.string()))
        yield pages.append_column("verdict", pa.array(verdicts, pa.string()))
