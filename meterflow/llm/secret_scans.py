"""Incremental secret scanning across all file versions, using only DataFrame functions.

Each text is content-addressed by its SHA-256. A ledger records which rule versions have scanned
each blob, along with their findings. A run scans only the (blob, rule) pairs missing from the
ledger, deduplicating blobs across paths, and then joins the findings back to every path. That join
is salted for heavily duplicated blobs. The ledger stores only offsets, never secret values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from meterflow.llm.hot_keys import HotKeys
from meterflow.sources import files
from meterflow.sources.scratch import materialize, new_scratch_path

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
_SECRETS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule defined by a Java regex, which must never match an empty string.

    Matches are leftmost and non-overlapping. The full match is reported as a finding if its
    capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of the rule, so that editing it triggers a rescan of every blob."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of PEM private keys, GitHub tokens and JSON web tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("github", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJhbGci[\w-]{4,512}+\.[\w-]++\.[\w-]++"),
)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    *,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``keys``, ``blob`` hash and detected ``secrets`` for each row of ``versions``.

    ``keys`` identify a text's location, such as a path and a commit. ``secrets`` lists ``kind``,
    ``start`` and ``end`` (code points, end exclusive), sorted by start and then by rule order.
    ``ledger_path`` is a Parquet directory that this run reads and appends to. If it is omitted,
    every blob is scanned.

    Texts are scanned in full, and null is treated as empty. Rows with duplicate or null keys each
    get their own result, other columns are dropped, and empty input returns no rows.
    """
    locations, findings = _scan_incrementally(versions, ledger_path, keys, text, rules)
    secrets = coalesce("secrets", array().cast(_SECRETS_TYPE))
    return (
        _find_hot_blobs(locations)
        .join(locations, findings, "blob", "left", spread_by="place")
        .select("place.*", lower(F.hex("blob")).alias("blob"), secrets.alias("secrets"))
    )


def redact_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    *,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows and columns of ``versions``, with each ``scan_secrets`` finding masked.

    Overlapping or adjacent findings share one mask. Nulls and texts without findings are unchanged.
    """
    locations, findings = _scan_incrementally(versions, ledger_path, keys, text, rules)
    rows = _select_with_blob_hash(
        versions, text, struct("*").alias("row"), struct(*keys).alias("place")
    )
    findings = findings.hint("shuffle_hash")
    rows = _find_hot_blobs(locations).join(
        rows, findings, "blob", "left", spread_by="place"
    )
    original = col("row")[text]
    secrets = col("secrets")
    masked = when(secrets.isNull(), original).otherwise(
        _mask_secrets(original, secrets, mask)
    )
    return rows.select(col("row").withField(text, masked).alias("row")).select("row.*")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per scan of a ``blob``, with the ``rules`` versions and their ``findings``.

    Rows are self-contained, so a failed or concurrent run can at worst cause duplicate work.
    """
    if not files.exists(spark, ledger_path):
        no_entries = array().cast(ArrayType(StructType.fromDDL(_LEDGER_SCHEMA)))
        return spark.range(1).select(inline(no_entries)).filter(lit(False))
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def _scan_incrementally(
    versions: DataFrame,
    ledger_path: str | None,
    keys: Sequence[str],
    text: str,
    rules: Sequence[Rule],
) -> tuple[DataFrame, DataFrame]:
    """Update the ledger, then return each row's blob hash and the blobs that contain secrets."""
    spark = versions.sparkSession
    ledger_path = ledger_path or new_scratch_path(spark, "secret-ledger")
    rows = _select_with_blob_hash(
        versions, text, struct(*keys).alias("place"), _null_to_empty(text).alias("text")
    )
    locations = materialize(rows.select("place", "blob"), "blob-addresses")
    unscanned = materialize(
        _find_unscanned_blobs(locations, read_ledger(spark, ledger_path), rules),
        "unseen-blobs",
    )
    if not unscanned.isEmpty():
        # Adding the location hash (``witness``) to the join key avoids skew and deduplicates blobs.
        rows = rows.withColumn("witness", xxhash64("place"))
        texts = rows.join(unscanned.hint("shuffle_hash"), ["blob", "witness"])
        _build_ledger_entries(texts, rules).write.mode("append").parquet(ledger_path)
    return locations, materialize(
        _get_current_findings(read_ledger(spark, ledger_path), rules), "secrets"
    )


def _find_hot_blobs(locations: DataFrame) -> HotKeys:
    return HotKeys.of(locations.groupBy("blob").count(), "blob")


def _find_unscanned_blobs(
    locations: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs not yet scanned by all ``rules``, each with the hash of one of its locations."""
    rule_versions = array(*(lit(rule.version) for rule in rules))
    combined = locations.select("blob", xxhash64("place").alias("witness")).unionByName(
        ledger.select("blob", "rules"), allowMissingColumns=True
    )
    pending_rules = [
        when(
            ~bool_or(array_contains("rules", rule.version)).eqNullSafe(True),
            rule_versions[index],
        )
        for index, rule in enumerate(rules)
    ]
    blobs = combined.groupBy("blob").agg(
        F.min("witness").alias("witness"),
        array_compact(array(*pending_rules)).alias("rules"),
    )
    return blobs.filter(col("witness").isNotNull() & (size("rules") > 0))


def _build_ledger_entries(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each text's pending rules, deriving match offsets from a running sum of lengths."""
    per_rule = [
        when(array_contains("rules", rule.version), _extract_matches(rule))
        for rule in rules
    ]
    matches = texts.select(
        "blob", "rules", inline_outer(flatten(array_compact(array(*per_rule))))
    )
    running_window = Window.partitionBy("blob", "rule").orderBy("index")
    end = F.sum(col("gap") + col("length")).over(running_window)
    finding = struct("rule", (end - col("length")).alias("start"), end.alias("end"))
    with_offsets = matches.repartition("blob").distinct().withColumn("finding", finding)
    return with_offsets.groupBy("blob", "rules").agg(
        collect_list(when(col("valid"), col("finding"))).alias("findings")
    )


def _extract_matches(rule: Rule) -> Column:
    """Return each match of ``rule`` in the ``text`` column, with the preceding gap's length."""
    pattern = lit(rule.pattern)

    def to_match_structs(full_matches: Column, gaps: Column, groups: Column) -> Column:
        return transform(
            full_matches,
            lambda match, index: struct(
                lit(rule.version).alias("rule"),
                index.alias("index"),
                length(gaps[index]).alias("gap"),
                length(match).alias("length"),
                (length(groups[index]) >= rule.min_length).alias("valid"),
            ),
        )

    def annotate_matches(full_matches: Column) -> Column:
        groups = (
            regexp_extract_all("text", pattern, rule.group)
            if rule.group
            else full_matches
        )
        context = struct(split("text", pattern).alias("gaps"), groups.alias("groups"))
        matches = _evaluate_once(
            context, lambda ctx: to_match_structs(full_matches, ctx.gaps, ctx.groups)
        )
        return when(size(full_matches) > 0, matches)

    return _evaluate_once(regexp_extract_all("text", pattern, 0), annotate_matches)


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``blob`` and sorted ``secrets`` for blobs flagged by the current rule versions."""
    order = array_position(array(*(lit(rule.version) for rule in rules)), col("rule"))
    kinds = array(*(lit(rule.kind) for rule in rules))
    findings = ledger.select("blob", inline("findings")).withColumn(
        "order", order.cast("int")
    )
    ordered = array_sort(collect_set(struct("start", "order", "end")))
    secrets = transform(
        ordered,
        lambda finding: struct(
            element_at(kinds, finding.order), finding.start, finding.end
        ),
    )
    return (
        findings.filter("order > 0")
        .groupBy("blob")
        .agg(secrets.cast(_SECRETS_TYPE).alias("secrets"))
    )


def _mask_secrets(text: Column, secrets: Column, mask: str) -> Column:
    """Replace the ``secrets`` spans in ``text`` with ``mask``.

    With starts and ends sorted separately, unmasked text runs from the n-th end to the next start.
    """
    starts = array_append(secrets["start"], length(text).cast("long"))
    ends = array_prepend(array_sort(secrets["end"]), lit(0).cast("long"))
    gaps = zip_with(
        ends, starts, lambda low, high: array(low + 1, high - low).cast("array<int>")
    )
    unmasked = F.filter(
        gaps, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == size(secrets))
    )
    return _evaluate_once(
        split(text, ""),
        lambda characters: array_join(
            transform(
                unmasked,
                lambda gap: array_join(F.slice(characters, gap[0], gap[1]), ""),
            ),
            mask,
        ),
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda reuses it."""
    return transform(array(value), func)[0]


def _select_with_blob_hash(
    versions: DataFrame, text: str, *columns: Column
) -> DataFrame:
    """Select ``columns`` and ``blob``. The explode stops the optimizer from rehashing per use."""
    blob_hash = unhex(sha2(_null_to_empty(text), 256))
    return versions.select(*columns, explode(array(blob_hash)).alias("blob"))


def _null_to_empty(text: str) -> Column:
    return coalesce(text, lit(""))
