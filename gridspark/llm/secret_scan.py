"""Detect credentials, including those whose parts look harmless in isolation.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are always
reported. Weak ones, such as a user name, a short password or a URL, are reported only when a complementary
part occurs nearby in the same paragraph. Only built-in Spark functions are used, and only positions are shuffled.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    nvl,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from gridspark.llm.documents import (
    ROW_KEY,
    left_join_results,
    select_keyed_texts,
    row_key,
)
from gridspark.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A rule that detects one kind of credential part from the leftmost, non-overlapping matches of ``pattern``.

    Capture group ``group`` holds the part. It must end where the match ends and have at least ``min_length``
    characters. Matches that also match ``unless`` are dropped.
    ``clues`` are optional substrings used as a fast prefilter; if given, every match must contain one of them.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    min_length: int = 1
    strong: bool = False
    clues: tuple[str, ...] = ()
    unless: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_WORD_CHAR = r"""[^\s"'`,;<>]"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"(?i)({_SECRET_NAMES}){_ASSIGNMENT_PATTERN}({_VALUE_CHAR}+)",
        2,
        8,
        strong=True,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", strong=True, clues=("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{32,}", strong=True),
    Detector(
        "bare_key",
        SECRET,
        "(?<![A-Za-z0-9+/.])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    ),
    # Cases not covered by "assign": other password key names, and values that are short or contain other characters.
    Detector(
        "password",
        SECRET,
        rf"(?i)(?:\b(?:pwd|pass|pin)|{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}({_WORD_CHAR}+)",
        group=1,
        min_length=3,
        clues=_ASSIGNMENT_OPERATORS,
        unless=rf"(?i)\A(?:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{8,}}+\z",
    ),
    Detector(
        "url_password", SECRET, r"://[^\s/:@]*+:([^\s/@<>]++)(?=@)", 1, clues=("://",)
    ),
    Detector(
        "url_user", IDENTIFIER, r"://([^\s/:@<>]++)(?=:[^\s/@]++@)", 1, clues=("://",)
    ),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|(?:client|account|key|app)_?id){_ASSIGNMENT_PATTERN}({_WORD_CHAR}+)",
        group=1,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]*+@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
        1,
        clues=("://",),
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([a-z0-9.-]++(?::[0-9]+)?)(?!://)",
        group=1,
        clues=_ASSIGNMENT_OPERATORS,
    ),
)

_BLANK_LINE = Detector("blank_line", None, r"\n[\x20\t\r]*+\n")
_CANDIDATE_COLUMNS = ("detector", "match_start", "start", "end")


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``: an array of ``kind``, ``role``, ``start``, ``end`` and ``linked``.

    Positions are zero-based code point offsets, end exclusive. Findings are sorted by start, then by detector order.
    A secret is ``linked`` with a non-overlapping identifier or endpoint that is at most ``max_distance`` characters
    away, with no blank line in between. Each finding also has ``match_start``, the offset of the full regex match.
    For an assigned value, this points to the key name.

    Findings depend only on the text, so duplicate rows and rows with null or duplicate ids all get results. Null and
    empty texts have no findings.
    """
    kinds = lit([detector.kind for detector in detectors])
    roles = lit([detector.role for detector in detectors])

    def build_finding(part: Column) -> Column:
        labels = kinds[part.detector].alias("kind"), roles[part.detector].alias("role")
        return struct(
            *labels,
            *(
                part[field].alias(field)
                for field in ("start", "end", "linked", "match_start")
            ),
        )

    fields = ("start", "detector", "end", "linked", "match_start")
    findings_by_text = _collect_per_text(
        _detect_findings(docs, detectors, max_distance), fields
    )
    findings = coalesce(transform(arrays_zip(*fields), build_finding), array())
    rows = docs.withColumns(row_key()).select("doc_id", *ROW_KEY)
    return left_join_results(
        rows, findings_by_text, {key: col(key) for key in ROW_KEY}
    ).select("row.doc_id", findings.alias("findings"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "<redacted>",
    length: str | None = None,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each group of overlapping or adjacent findings with ``mask``, keeping all rows and columns.

    If ``length`` names a column, it is updated with the new length of each redacted text. Rows without findings,
    including those with null text, are unchanged.
    """
    preceding_rows = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = _detect_findings(docs, detectors, max_distance).withColumn(
        "covered", F.max("end").over(preceding_rows)
    )
    joined = left_join_results(
        docs, _collect_per_text(findings, ("start", "covered", "end")), row_key()
    )

    text = col("row.text")
    span_starts = F.filter(
        arrays_zip("start", "covered"),
        lambda span: span.start > nvl(span.covered, lit(-1)),
    )
    unmasked_segments = transform(
        span_starts,
        lambda span: substr(
            text, zeroifnull(span.covered) + 1, span.start - zeroifnull(span.covered)
        ),
    )
    masked = concat_ws(mask, unmasked_segments, substr(text, array_max("end") + 1))
    joined = joined.select("row", when(col("end").isNotNull(), masked).alias("masked"))
    row = col("row").withField("text", coalesce("masked", text))
    if length:
        row = row.withField(length, coalesce(F.length("masked"), col("row")[length]))
    return joined.select(row.alias("row")).select("row.*")


def _collect_per_text(findings: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Aggregate findings into one row per text, with one parallel array per field, sorted by ``fields``."""
    aggregated = findings.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct(*fields))).alias("parts")
    )
    return aggregated.select(*ROW_KEY, *(f"parts.{field}" for field in fields))


def _detect_findings(
    docs: DataFrame, detectors: Sequence[Detector], max_distance: int
) -> DataFrame:
    if max_distance < 1:
        raise ValueError("reach must be positive")
    candidates = materialize(_find_candidates(select_keyed_texts(docs), detectors))
    strong = candidates.filter("strong").select(
        *ROW_KEY, *_CANDIDATE_COLUMNS, lit(False).alias("linked")
    )
    findings = strong.unionByName(
        _link_candidates(candidates, max_distance).withColumn("linked", lit(True))
    )
    return findings.groupBy(*ROW_KEY, *_CANDIDATE_COLUMNS).agg(
        F.max("linked").alias("linked")
    )


def _has_match(detector: Detector) -> Column:
    text = col("text")
    prefilter = (
        reduce(operator.or_, map(text.contains, detector.clues))
        if detector.clues
        else lit(True)
    )
    return prefilter & text.rlike(detector.pattern)


def _extract_match_offsets(detector_index: int, detector: Detector) -> Column:
    """Return each match's offset from the end of the previous match, since Spark does not expose absolute offsets."""
    segments = arrays_zip(
        split("text", detector.pattern).alias("gap"),
        regexp_extract_all("text", lit(detector.pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(detector.pattern), detector.group).alias("part"),
    )

    def measure_segment(segment: Column, match_index: Column) -> Column:
        is_excluded = (
            segment.whole.rlike(detector.unless) if detector.unless else lit(False)
        )
        return struct(
            lit(detector_index).alias("detector"),
            match_index.alias("turn"),
            (F.length(segment.gap) + F.length(segment.whole)).alias("advance"),
            F.length(segment.whole).alias("matched"),
            when(is_excluded, 0).otherwise(F.length(segment.part)).alias("length"),
        )

    return when(_has_match(detector), transform(segments, measure_segment)).otherwise(
        array()
    )


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every candidate with its position and ``scope``, the number of blank lines before it."""
    all_detectors = [*detectors, _BLANK_LINE]

    def get_detector_attr(name: str) -> Column:
        return lit([getattr(detector, name) for detector in all_detectors])[
            col("detector")
        ]

    matching_texts = texts.filter(reduce(operator.or_, map(_has_match, detectors)))
    matches = matching_texts.select(
        *ROW_KEY,
        inline(
            concat(
                *(_extract_match_offsets(*entry) for entry in enumerate(all_detectors))
            )
        ),
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*ROW_KEY, "detector").orderBy("turn"))
        .cast("int")
    )
    spans = matches.filter("advance IS NOT NULL").distinct().withColumn("end", end)
    spans = spans.withColumns(
        {
            "start": expr("end - length"),
            "role": get_detector_attr("role"),
            "strong": get_detector_attr("strong"),
        }
    )
    paragraph_index = count_if(col("role").isNull()).over(
        Window.partitionBy(*ROW_KEY).orderBy("start")
    )
    candidates = spans.withColumns(
        {"scope": paragraph_index, "match_start": expr("end - matched")}
    )
    return candidates.filter(
        col("role").isNotNull() & (col("length") >= get_detector_attr("min_length"))
    )


def _link_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Range join secrets to nearby identifiers and endpoints, and return both sides of each pair.

    The join key includes a bin of ``max_distance`` characters, which bounds the comparisons per candidate regardless
    of how many candidates the text contains.
    """

    def assign_bins(df: DataFrame, margin: int, alias: str) -> DataFrame:
        bins = expr(
            f"explode(sequence((start - {margin}) DIV {max_distance}, (end + {margin}) DIV {max_distance}))"
        )
        candidate = struct(*_CANDIDATE_COLUMNS)
        return df.select(
            *ROW_KEY, "scope", bins.alias("stretch"), candidate.alias(alias)
        )

    secrets = assign_bins(
        candidates.filter(col("role") == SECRET), max_distance, "secret"
    )
    non_secrets = assign_bins(candidates.filter(col("role") != SECRET), 0, "other")
    gap = expr("greatest(other.start - secret.end, secret.start - other.end)")
    pairs = secrets.join(non_secrets, [*ROW_KEY, "scope", "stretch"]).filter(
        gap.between(0, max_distance)
    )
    return pairs.select(*ROW_KEY, inline(array("secret", "other")))
