"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

High-confidence parts are always reported. Others are weak: a user name, a short password or a URL is
harmless or ambiguous on its own. A weak part is reported only if an interval join finds a complementary
part nearby in the same scope, which is a paragraph or a section of a configuration file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rollcall.llm.corpus import KEY, evaluate_once, select_keyed_text, join_findings
from rollcall.llm.spans import spans_or_empty
from rollcall.storage import materialize_with_stats

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of credential part. Group 1 of ``pattern`` is its span and must end the match.

    Non-overlapping matches are found left to right, then those with a span shorter than ``min_chars`` are dropped.
    """

    kind: str
    role: str
    pattern: str
    min_chars: int = 1
    weak: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"',;]+)"""
_NAME_START = r"(?i)(?<![a-z0-9])"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        min_chars=6,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", SECRET, r"([0-9a-f]{24,})"),
    Detector(
        "account",
        IDENTIFIER,
        rf"{_NAME_START}(?:user(?:_?name)?|login|uid|(?:client|account|tenant|app|key)_?s?id){_ASSIGNMENT}{_VALUE}",
        weak=True,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"{_NAME_START}(?:(?:pwd|pass|passphrase|(?:access|secret|private)_?key){_ASSIGNMENT}"
        rf"|(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}(?![A-Za-z0-9+/_.=-]{{6}})){_VALUE}",
        weak=True,
    ),
    Detector(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])"
        r"(?<![.:-])([A-Za-z0-9+/]++={0,2})",
        weak=True,
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]++:([^\s/@]++)(?=@)", weak=True),
    Detector(
        "url",
        ENDPOINT,
        r"""(?<![A-Za-z0-9+])((?:jdbc:)?[A-Za-z][A-Za-z0-9+]*+://[^\s"'<>]+)""",
        weak=True,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"{_NAME_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT}([a-z0-9.-]++(?::[0-9]+)?)(?!://)",
        weak=True,
    ),
)

# A blank line, a line of dashes or a [section] header starts a new scope.
_SCOPE_BREAK = Detector(
    "scope", "scope", r"(\n[\x20\t\r]*+(?=\n|---|\[[^\]\n]++\][\x20\t\r]*+\n))"
)


def scan_secrets(
    documents: DataFrame,
    max_distance: int = 256,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add ``secrets``: each reported part's ``start``, ``kind``, ``end``, ``weak``, ``linked_to`` and ``match_start``.

    Offsets are in code points. Parts are sorted by start, then by their order in ``detectors``. Two parts
    are linked if they share a scope, are at most ``max_distance`` code points apart and exactly one is a
    secret; ``linked_to`` lists the roles of the linked parts. ``start`` is the offset of the value, and
    ``match_start`` is the offset of the full match, including any prefix such as ``token=``.

    Null or empty text has no secrets. See `rollcall.llm.corpus` for other edge cases.
    """
    parts = materialize_with_stats(_find_candidates(documents, detectors))
    reported = parts.join(
        _link_nearby_parts(parts, max_distance), [*KEY, "detector", "start"], "left"
    ).filter(~col("weak") | col("linked_to").isNotNull())
    linked_to = spans_or_empty("linked_to").alias("linked_to")
    secret = struct(
        "start", "detector", "kind", "end", "weak", linked_to, "match_start"
    )
    sorted_secrets = transform(
        sort_array(collect_list(secret)), lambda part: part.dropFields("detector")
    )
    return join_findings(
        documents,
        reported.groupBy(*KEY).agg(sorted_secrets.alias("secrets")),
        secrets=spans_or_empty("secrets"),
    )


def _find_candidates(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each candidate with its span and scope. The scan emits only lengths; running sums give the offsets."""

    def with_scope_breaks(candidates: Column) -> Column:
        return when(
            size(candidates) > 1, concat(candidates, _extract_matches(_SCOPE_BREAK, -1))
        ).otherwise(candidates)

    candidates = concat(
        *(_extract_matches(detector, i) for i, detector in enumerate(detectors))
    )
    matches = select_keyed_text(documents).select(
        *KEY, inline(evaluate_once(candidates, with_scope_breaks))
    )
    detector_window = Window.partitionBy(*KEY, "detector").orderBy("number")
    is_break = col("role") == _SCOPE_BREAK.role
    return (
        matches.repartition(*KEY)
        .distinct()
        .withColumn("end", F.sum("advance").over(detector_window))
        .filter("long_enough")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn(
            "scope", count_if(is_break).over(Window.partitionBy(*KEY).orderBy("start"))
        )
        .filter(~is_break)
        .select(
            *KEY,
            "scope",
            "detector",
            "kind",
            "role",
            "weak",
            "start",
            "end",
            "match_start",
        )
    )


def _extract_matches(detector: Detector, detector_index: int) -> Column:
    """Return a struct per match in ``text``, with its span ``length`` and ``advance`` from the previous match's end."""
    pattern = lit(detector.pattern)

    def build_match_struct(segment: Column, match_index: Column) -> Column:
        return struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.role).alias("role"),
            lit(detector.weak).alias("weak"),
            match_index.alias("number"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["span"]).alias("length"),
            length(segment["match"]).alias("match_length"),
            (length(segment["span"]) >= detector.min_chars).alias("long_enough"),
        )

    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, 1).alias("span"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )
    return when(regexp_like("text", pattern), matches).otherwise(array())


def _link_nearby_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Compute ``linked_to`` for each part that has a complementary part nearby.

    This is a range join on bins of ``max_distance`` code points. Each part is assigned to every bin that its
    span overlaps after extending its end by ``max_distance``. The number of parts per bin is bounded, so the
    join stays linear even for a file containing only credentials.
    """
    bins = sequence(
        floor(col("start") / max_distance),
        floor((col("end") + max_distance) / max_distance),
    )
    part = struct("detector", "role", "start", "end")
    binned_parts = parts.select(
        *KEY, "scope", explode(bins).alias("cell"), part.alias("part")
    )
    is_secret = col("part.role") == SECRET
    secrets = binned_parts.filter(is_secret).withColumnRenamed("part", "secret")
    non_secrets = binned_parts.filter(~is_secret).withColumnRenamed("part", "other")
    gap = greatest("secret.start", "other.start") - least("secret.end", "other.end")
    links = array(
        *(
            struct(
                f"{source}.detector",
                f"{source}.start",
                col(f"{target}.role").alias("partner"),
            )
            for source, target in (("secret", "other"), ("other", "secret"))
        )
    )
    return (
        secrets.join(non_secrets, [*KEY, "scope", "cell"])
        .filter(gap <= max_distance)
        .select(*KEY, inline(links))
        .groupBy(*KEY, "detector", "start")
        .agg(sort_array(collect_set("partner")).alias("linked_to"))
    )
