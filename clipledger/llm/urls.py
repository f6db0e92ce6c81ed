"""URL allowlists and blocklists, looked up in Bloom filter cascades to avoid a join.

A rule is a host and a path. It matches that host and all its subdomains when the URL's path starts with the rule's
path. Each URL therefore has a few lookup keys, its host suffixes combined with its path prefixes, and a rule matches
if it equals one of them. One cascade, built over the keys of all URLs in the corpus, determines exactly which keys
are rules. A second, built over the rules, determines which are block rules. The pages are never shuffled.

Cascades are broadcast, so their size is capped. The default limit holds tens of millions of rules; a larger list
falls back to a join on the URL keys, with the same result.

The longest matching rule takes precedence, with ties broken by the longer host. A rule listed with both verdicts
blocks. A URL that is null or has no ``://`` has an empty host and path and matches no rule. Each input row produces
one output row, regardless of URL length or duplicates. Empty input gives an empty result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.parsing import lower_ascii
from clipledger.llm.cascade import MAX_CASCADE_BYTES, BloomCascade, CascadeTooLarge
from clipledger.llm.rows import salted_join, text_or_empty, unique_column_name
from clipledger.llm.scratch import materialize
from clipledger.llm.tasks import chunk_by_size, make_batch_udf, make_row_udf, values

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
KEYS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs by ``rules`` (``verdict``, ``host``, ``path``); unmatched URLs get the ``default`` verdict.

    A rule's path starts with ``/``, or is null or empty to match every path. A malformed rule fails the job.
    """

    rules: DataFrame
    default: str = ALLOW
    max_bytes: int = MAX_CASCADE_BYTES

    def judge(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``host``, ``path``, the best matching ``rule`` (null if none), and the ``verdict`` to every row."""
        rules = _build_rule_keys(self.rules)
        url = F.make_valid_utf8(text_or_empty(url_column))
        host = lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
        path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
        shapes = sorted(
            map(tuple, rules.select("labels", "length").distinct().collect()),
            reverse=True,
        )
        build_keys = partial(_build_lookup_keys, shapes=shapes)
        keys_udf = make_row_udf(build_keys, pa.list_(pa.string()))
        url_keys = pages.select(F.explode_outer(keys_udf(host, path)).alias("key"))
        try:
            rule_cascade = BloomCascade.build(rules, url_keys, self.max_bytes)
            block_cascade = BloomCascade.build(
                rules.filter(F.col("verdict") == BLOCK), rules, self.max_bytes
            )
        except CascadeTooLarge:
            match_column = unique_column_name(pages, "winner")
            host_path = F.struct(host.alias("host"), path.alias("path"))
            joined = _join_best_matching_rules(
                pages, host_path, keys_udf, rules
            ).select("values.*", F.col("winner").alias(match_column))
            return self._with_verdicts(joined, host, path, F.col(match_column)).drop(
                match_column
            )

        def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            best_rules = []
            for chunk in chunk_by_size(
                map(build_keys, values(hosts), values(paths)), len, KEYS_PER_BLOCK
            ):
                keys = list(chain.from_iterable(chunk))
                matched_keys = set(compress(keys, rule_cascade.contains(keys)))
                best_rules += [
                    max(
                        filter(matched_keys.__contains__, row_keys), key=len, default=""
                    )
                    for row_keys in chunk
                ]
            return pa.record_batch(
                {"rule": best_rules, "blocks": block_cascade.contains(best_rules)}
            ).to_struct_array()

        best_match = make_batch_udf(
            find_longest_match, pa.struct({"rule": pa.string(), "blocks": pa.bool_()})
        )(host, path)
        return self._with_verdicts(pages, host, path, best_match)

    def _with_verdicts(
        self, pages: DataFrame, host: Column, path: Column, best_match: Column
    ) -> DataFrame:
        rule = F.when(best_match["rule"] != "", best_match["rule"])
        verdict = (
            F.when(rule.isNull(), self.default)
            .when(best_match["blocks"], BLOCK)
            .otherwise(ALLOW)
        )
        return pages.withColumns(
            {"host": host, "path": path, "rule": rule, "verdict": verdict}
        )


def _join_best_matching_rules(
    pages: DataFrame,
    host_path: Column,
    keys_udf: Callable[..., Column],
    rules: DataFrame,
) -> DataFrame:
    """Return each page's columns as ``values`` and the best matching rule for its ``host_path`` struct as ``winner``."""
    rows = pages.select(
        host_path.alias("place"),
        F.struct("*").alias("values"),
        F.spark_partition_id().alias("origin"),
    )
    key = F.explode_outer(keys_udf("place.host", "place.path")).alias("key")
    keys = materialize(
        rows.select("place").distinct().select("place", key), "url-keys"
    ).dropna()
    verdicts = rules.groupBy("key", "labels").agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    )
    longest_match = F.max(
        F.struct(F.length("key"), "labels", F.col("key").alias("rule"), "blocks")
    ).alias("winner")
    best_matches = (
        salted_join(keys, verdicts, "key", spread_by="place")
        .groupBy("place")
        .agg(longest_match)
    )
    return salted_join(rows, best_matches, "place", "left", spread_by="origin")


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Validate the rules and return each one's ``key``, ``verdict``, number of host ``labels`` and path ``length``."""
    host = lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    error = F.raise_error(
        F.concat_ws(" ", F.lit("malformed URL rule:"), "verdict", host, path)
    )
    key = F.when(is_valid, F.concat(host, path)).otherwise(error)
    shape = F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("length")
    return materialize(rules.select(key.alias("key"), "verdict", *shape), "url-rules")


def _build_lookup_keys(
    host: str, path: str, shapes: Sequence[tuple[int, int]]
) -> list[str]:
    """Build a URL's lookup keys, longest host first. Only the rules' (label count, path length) shapes can match."""
    labels = host.split(".")
    candidate_shapes = (
        (count, length)
        for count, length in shapes
        if count <= len(labels) and length <= len(path)
    )
    return [
        ".".join(labels[-count:]) + path[:length] for count, length in candidate_shapes
    ]
