"""Find credentials across all file versions, scanning each distinct text only once.

Texts are keyed by SHA-256 and rules by a hash of their definition. A cache records which
(text, rule) pairs have been scanned and their match offsets, but never the secrets themselves.
Only new texts and new or changed rules trigger a scan; all other results come from the cache.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from posixpath import dirname

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapworks import files
from lapworks.functions.clauses import aliased_exprs
from lapworks.llm.batches import Record, flat_map
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import keep_first
from lapworks.schemas import to_ddl
from lapworks.session import ship_module_by_value
from lapworks.sources.inputs import empty_dataframe
from lapworks.workspace import materialize_as_parquet

ship_module_by_value(__name__)

# Broadcast up to this many unscanned blob ids or findings to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 100_000

_CACHE_SCHEMA = {
    "blob_id": "binary",
    "rules": "array<string>",
    "findings": "array<struct<rule: string, start: bigint, end: bigint>>",
}
_BLOB_ID = "unhex(sha2(coalesce(text, ''), 256))"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule: matches of `pattern` whose `group` is at least `min_length` long."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule's definition, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the leftmost non-overlapping matches as end-exclusive code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials identifiable by their published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!-))*+-----END [A-Z ]{11,31}-----",
    ),
    Rule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"//[^\s/:@]++:[^\s/@]++@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


@dataclass(frozen=True)
class ScanCache:
    """An append-only cache of scan results, stored in a directory.

    Each update writes its own subdirectory, which is only read once it has a `_SUCCESS` marker.
    An interrupted update can therefore be safely retried.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Read one row per blob and update: `blob_id`, the `rules` applied and their `findings`."""
        committed_dirs = [
            dirname(marker)
            for marker in files.glob(self.spark, f"{self.path}/*/_SUCCESS")
        ]
        if not committed_dirs:
            return empty_dataframe(self.spark, _CACHE_SCHEMA)
        return self.spark.read.schema(to_ddl(_CACHE_SCHEMA)).parquet(*committed_dirs)

    def update(self, docs: DataFrame, rules: Sequence[Rule] = RULES) -> int:
        """Scan each distinct `text` with its uncached rules. Return the number of texts scanned."""
        blobs = docs.selectExpr(f"{_BLOB_ID} AS blob_id", "text")
        cache_misses = materialize_as_parquet(
            self._unseen(blobs.select("blob_id").distinct(), rules)
        )
        num_misses = cache_misses.count()
        if num_misses == 0:
            return 0
        if num_misses <= MAX_BROADCAST_ROWS:
            blobs = blobs.join(
                F.broadcast(cache_misses.select("blob_id")), "blob_id", "left_semi"
            )
        pending_blobs = keep_first(blobs, ["blob_id"], ["blob_id"]).join(
            cache_misses, "blob_id"
        )
        scan = partial(_scan_blob, {rule.version: rule for rule in rules})
        (
            flat_map(pending_blobs, scan, to_ddl(_CACHE_SCHEMA))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(f"{self.path}/update-{uuid.uuid4().hex}")
        )
        return num_misses

    def findings(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Return `blob_id` and `findings` for each cached blob that matched any of `rules`."""
        rule_versions = F.lit([r.version for r in rules])
        kinds = F.lit([r.kind for r in rules])

        def with_rule_index(finding: Column) -> Column:
            rule_index = F.array_position(rule_versions, finding.rule).cast("int")
            return F.struct(
                finding.start.alias("start"),
                rule_index.alias("rule"),
                finding.end.alias("end"),
            )

        def with_rule_kind(finding: Column) -> Column:
            kind = F.element_at(kinds, finding.rule)
            return F.struct(
                kind.alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            )

        exploded = self.entries().selectExpr("blob_id", "explode(findings) AS found")
        return (
            exploded.filter(F.array_contains(rule_versions, exploded.found.rule))
            .groupBy("blob_id")
            .agg(
                F.sort_array(F.collect_set(with_rule_index(exploded.found))).alias(
                    "findings"
                )
            )
            .withColumn("findings", F.transform("findings", with_rule_kind))
        )

    def _unseen(self, blob_ids: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        applied_rules = (
            self.entries()
            .groupBy("blob_id")
            .agg(*aliased_exprs(seen="flatten(collect_set(rules))"))
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        joined = blob_ids.join(applied_rules, "blob_id", "left")
        return joined.select("blob_id", pending_rules.alias("rules")).filter(
            "size(rules) > 0"
        )


def find_secrets(
    docs: DataFrame, cache: ScanCache, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update the scan cache and add a `findings` column to `docs`.

    Only `text` is required. Other columns, such as path and revision, are preserved, but an
    existing `findings` column is overwritten. Findings have a `kind`, `start` and `end` and are
    sorted by start offset, then by rule order. Null text is treated as empty and has no findings.
    Duplicate rows each receive their findings.
    """
    scanned = _with_findings(docs.drop("findings"), cache, rules)
    return scanned.selectExpr("version.*", "coalesce(findings, array()) AS findings")


def redact_secrets(
    docs: DataFrame, cache: ScanCache, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replace each finding in `text` with `[REDACTED]`, merging overlapping findings.

    All rows are retained. Other columns and null texts are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts, findings.to_pylist())
        return pa.array(
            (_redact(text.as_py(), text_findings) for text, text_findings in pairs),
            pa.string(),
        )

    scanned = _with_findings(docs, cache, rules)
    redacted_doc = scanned.version.withField(
        "text", redact_texts("version.text", "findings")
    )
    return scanned.select(redacted_doc.alias("version")).select("version.*")


def _with_findings(
    docs: DataFrame, cache: ScanCache, rules: Sequence[Rule]
) -> DataFrame:
    cache.update(docs, rules)
    keyed_docs = docs.selectExpr(f"{_BLOB_ID} AS blob_id", "struct(*) AS version")
    findings = materialize_as_parquet(cache.findings(rules))
    if findings.selectExpr("explode(findings)").count() <= MAX_BROADCAST_ROWS:
        findings = F.broadcast(findings)
    return null_safe_join(keyed_docs, findings, ["blob_id"], "left")


def _scan_blob(rules: dict[str, Rule], blob: Record) -> Iterator[Record]:
    findings = [
        {"rule": version, "start": start, "end": end}
        for version in blob["rules"]
        for start, end in rules[version].spans(blob["text"] or "")
    ]
    yield {"blob_id": blob["blob_id"], "rules": blob["rules"], "findings": findings}


def _redact(text: str | None, findings: list[Record] | None) -> str | None:
    if not findings:
        return text
    clean_segments, end = [], 0
    for finding in findings:
        if finding["start"] >= end:
            clean_segments.append(text[end : finding["start"]])
        end = max(end, finding["end"])
    return "[REDACTED]".join([*clean_segments, text[end:]])
