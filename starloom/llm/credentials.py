"""Find and redact secrets, linking the parts that make up one credential.

A credential often has several parts: an access identifier, a secret and an endpoint. Strong
(high-confidence) parts are always reported. Others, such as a username, a host or a short password,
are common in harmless text. These weak candidates are reported only if an interval join finds a
complementary part nearby, within the same scope.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, when

from starloom.llm.rows import (
    select_id_and_text,
    text_hash,
    join_decisions,
    replace_text,
)
from starloom.llm.texts import Rows, map_texts
from starloom.runtime import pin

MAX_LINK_DISTANCE = 300
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of credential part.

    The part is the last capture group that ``pattern`` matches, or else the whole match. Matches
    are leftmost and non-overlapping; those whose part fails the ``check`` regex are dropped. A rule
    for a secret lists its complementary rules in ``partners``.
    """

    name: str
    pattern: str
    check: str = ""
    strong: bool = False
    partners: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_IDENTIFIERS = ("access", "login")

CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        check=".{8}",
        strong=True,
        partners=(*_IDENTIFIERS, "endpoint"),
    ),
    CredentialRule("access", r"AKIA[A-Z0-9]+", check=".{16}", strong=True),
    CredentialRule("hex", r"[0-9a-f]{32,}", strong=True, partners=_IDENTIFIERS),
    CredentialRule(
        "password",
        rf"""(?i:password|passwd|pwd|pass|secret|token|api_?key){_ASSIGNMENT_PATTERN}([^\s"',;&}}]+)"""
        r"|://[^\s/:@]+:([^\s/@]+)@",
        # Exclude placeholders such as ${PASSWORD}, <yours> or ****.
        check=r"[^$<\[{*%].{3}",
        partners=(*_IDENTIFIERS, "endpoint"),
    ),
    CredentialRule(
        "opaque",
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        check=r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        partners=_IDENTIFIERS,
    ),
    CredentialRule(
        "login",
        r"(?i:user_?name|user|login|\buid|(?:user|client|account|key)[_ ]?id)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@+-]+)"
        r"|://([^\s/:@]+):[^\s/@]+@",
    ),
    CredentialRule(
        "endpoint",
        rf"(?:(?i:host_?name|host|server|endpoint){_ASSIGNMENT_PATTERN}(?:[a-z+]+://)?|://)"
        r"(?:[^\s/@]{1,200}@)?([A-Za-z0-9][\w.-]*\w(?::[0-9]+)?)",
    ),
)

# A scope ends at a blank line, a section header, a document separator or a closing brace.
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[^\]\n]*\][ \t\r]*\n|---)|\}")
# Every finding matches one of these rules or is linked to such a match, so other texts are skipped.
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in CREDENTIAL_RULES if rule.name not in ("opaque", "endpoint")
)
_RULE_NAMES_SQL = ", ".join(f"'{rule.name}'" for rule in CREDENTIAL_RULES)

_PART_FIELDS = ("start", "kind", "end", "match_start")
_PARTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("doc_id", "text_hash", "scope", *_PART_FIELDS)
)


def find_secrets(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE, whole_matches: bool = False
) -> DataFrame:
    """Find all strong credential parts, plus the weak ones linked by ``find_credential_links``.

    Returns one row per input row: ``doc_id`` and its ``findings`` with ``kind``, ``start`` and
    ``end`` (code points, end exclusive), sorted by start and then in ``CREDENTIAL_RULES`` order.
    Findings of different kinds may overlap. Null or empty texts have no findings. Null and
    duplicate ids are passed through, other columns are ignored, and empty input gives empty output.

    A finding spans the value that redaction removes. With ``whole_matches``, a strong finding
    spans the entire regex match, so an assignment starts at its keyword.
    """
    joined = join_decisions(
        select_id_and_text(docs),
        _build_findings(docs, max_distance, whole_matches),
        "left",
    )
    return joined.select("row.doc_id", coalesce("findings", array()).alias("findings"))


def find_credential_links(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Pair each ``secret`` with every nearby complementary ``partner`` in its scope, per ``doc_id``.

    ``max_distance`` is the largest allowed gap in code points. Duplicate rows count once.
    """
    links = _link_parts(_extract_parts(docs), max_distance).distinct()
    return links.selectExpr(
        "doc.doc_id", *(f"{_named_part_sql(p)} AS {p}" for p in ("secret", "partner"))
    )


def redact_secrets(
    docs: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each contiguous span of findings with ``placeholder``, keeping all rows and columns.

    Texts without findings, including nulls, are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        redacted = [
            text and placeholder.join(_split_around_findings(text, spans))
            for text, spans in pairs
        ]
        return pa.array(redacted, pa.string())

    flagged_text = when(col("findings").isNotNull(), col("row.text"))
    text = coalesce(redact(flagged_text, "findings"), "row.text")
    return replace_text(
        join_decisions(docs, _build_findings(docs, max_distance), "left"), text
    )


def _split_around_findings(text: str, findings: list[dict]) -> Iterator[str]:
    """Yield the text segments around findings, merging overlapping or adjacent findings."""
    position = 0
    for index, finding in enumerate(findings):
        if finding["start"] > position or index == 0:
            yield text[position : finding["start"]]
        position = max(position, finding["end"])
    yield text[position:]


def _scan_text_parts(text: str) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield each part's scope and ``_PART_FIELDS``, skipping weak parts covered by strong ones."""
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
    covered = np.zeros(len(text), bool)
    for rule_index, rule in enumerate(CREDENTIAL_RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex or 0)
            is_candidate = rule.strong or not covered[start:end].all()
            if is_candidate and re.match(rule.check, text[start:end]):
                covered[start:end] |= rule.strong
                match_start = match.start() if rule.strong else start
                yield bisect_right(
                    scope_ends, start
                ), start, rule_index, end, match_start


def _extract_parts(docs: DataFrame) -> DataFrame:
    """Extract each credential ``part`` and its ``scope`` from every distinct ``doc``."""

    def extract(rows: Rows) -> dict:
        rows = rows.filter(pc.match_substring_regex(rows["text"], _PREFILTER_PATTERN))
        texts = enumerate(rows["text"].to_pylist())
        parts = [
            (row_index, *part)
            for row_index, text in texts
            for part in _scan_text_parts(text)
        ]
        row_indices, *columns = (
            np.array(parts, np.int64).reshape(-1, 2 + len(_PART_FIELDS)).T
        )
        key_columns = {
            name: rows[name].take(row_indices) for name in ("doc_id", "text_hash")
        }
        return key_columns | dict(zip(("scope", *_PART_FIELDS), columns))

    parts = map_texts(
        select_id_and_text(docs, text_hash()), extract, _PARTS_SCHEMA, 16 * 2**20
    ).distinct()
    doc_expr = "struct(doc_id, text_hash) AS doc"
    part_expr = f"struct({', '.join(_PART_FIELDS)}) AS part"
    return pin(parts.selectExpr(doc_expr, "scope", part_expr))


def _link_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Link parts with an interval join, binned by ``max_distance`` to limit candidate pairs."""

    def explode_bins(margin: int, alias: str) -> DataFrame:
        lower = f"greatest(part.start - {margin}, 0)"
        upper = f"(part.end + {margin})"
        bins = f"explode(sequence({lower} div {max_distance + 1}, {upper} div {max_distance + 1})) AS cell"
        return parts.selectExpr("doc", "scope", bins, f"part AS {alias}")

    allowed_pairs = ", ".join(
        str(secret_index * len(CREDENTIAL_RULES) + partner_index)
        for secret_index, secret_rule in enumerate(CREDENTIAL_RULES)
        for partner_index, partner_rule in enumerate(CREDENTIAL_RULES)
        if partner_rule.name in secret_rule.partners
    )
    gap = expr("greatest(secret.start, partner.start) - least(secret.end, partner.end)")
    return (
        explode_bins(max_distance, "secret")
        .join(explode_bins(0, "partner").hint("merge"), ["doc", "scope", "cell"])
        .filter(
            f"secret.kind * {len(CREDENTIAL_RULES)} + partner.kind IN ({allowed_pairs})"
        )
        .filter(gap.between(0, max_distance))
        .select("doc", "secret", "partner")
    )


def _named_part_sql(part: str) -> str:
    """Build the SQL for a part struct with its rule index replaced by the rule name."""
    return f"struct(array({_RULE_NAMES_SQL})[int({part}.kind)] AS kind, {part}.start, {part}.end)"


def _build_findings(
    docs: DataFrame, max_distance: int, whole_matches: bool = False
) -> DataFrame:
    """Collect ``findings`` for each distinct document that has at least one."""
    parts = _extract_parts(docs)
    strong_indices = [
        index for index, rule in enumerate(CREDENTIAL_RULES) if rule.strong
    ]
    linked = _link_parts(parts, max_distance).selectExpr(
        "doc", "explode(array(secret, partner)) AS part"
    )
    reported = (
        parts.filter(col("part.kind").isin(strong_indices))
        .select("doc", "part")
        .union(linked)
    )
    if whole_matches:
        whole_match = col("part").withField("start", col("part.match_start"))
        reported = reported.withColumn("part", whole_match)
    findings = expr(
        f"transform(sort_array(collect_set(part)), p -> {_named_part_sql('p')}) AS findings"
    )
    return reported.groupBy("doc").agg(findings).select("doc.*", "findings")
