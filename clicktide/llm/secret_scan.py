"""Detect credentials in a corpus and distinguish widely copied examples from real leaks.

Regexes alone cannot separate the two, but corpus-wide counts can: a tutorial key appears under many owners, while a
leaked key appears under one. The scan outputs candidate hashes, never raw values, and runs entirely in the JVM.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import ColumnOrName, as_column
from clicktide.llm.documents import doc_id, stored
from clicktide.operators.skew import join_salted


class Detector(NamedTuple):
    """A regex detector that finds the leftmost non-overlapping matches of ``pattern``.

    The capture ``group`` of a match is a candidate if it has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Candidates from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
# These detectors produce many false positives, so their candidates are reported only when classified as live.
EXTENDED_DETECTORS = (
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)@", 1, 8),
    Detector(
        "opaque",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}={0,2}",
    ),
)
DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS

# Substrings commonly found in placeholder credentials.
PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|password|redacted|x{5}|0{8}|12345678|abcdefgh"
# Random keys switch often between lowercase, uppercase and digits. Paths and identifiers rarely do.
_CHAR_CLASS_TRANSITION = r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
_MIN_TRANSITIONS_PER_CHAR = 0.2


@dataclass(frozen=True)
class SecretScanConfig:
    """Thresholds for classifying candidates. The first matching verdict applies.

    - ``example``: found under at least ``example_owners`` owners and in at least ``example_repositories`` repositories.
    - ``placeholder``: looks like filler text, or has less than ``min_entropy`` bits of entropy per character.
    - ``live``: all repositories containing it have the same owner.
    - ``shared``: anything else, i.e. a plausible secret with a few owners.
    """

    example_owners: int = 3
    example_repositories: int = 3
    min_entropy: float = 2.75


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character, over printable ASCII."""
    size = F.octet_length(value)
    alphabet = F.split(
        F.lit(string.ascii_letters + string.digits + string.punctuation), ""
    )
    probs = F.transform(
        alphabet, lambda char: (size - F.octet_length(F.replace(value, char))) / size
    )
    nonzero_probs = F.filter(probs, lambda p: p > 0)
    return F.aggregate(nonzero_probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _is_plausible_secret(value: Column, kind: Column, rule: SecretScanConfig) -> Column:
    transition_count = F.length(value) - F.length(
        F.regexp_replace(value, _CHAR_CLASS_TRANSITION, "")
    )
    passes_transition_check = (kind != "opaque") | (
        transition_count >= _MIN_TRANSITIONS_PER_CHAR * F.length(value)
    )
    return (
        passes_transition_check
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & (_entropy(value) >= rule.min_entropy)
    )


def _parse_matches(detector_index: int, detector: Detector) -> Column:
    """Extract the candidate value and relative offsets of each match in the ``detector.kind`` column.

    ``advance`` is the number of characters from the end of the previous match to the end of this one. ``tail`` is
    the number of characters in the match after the candidate.
    """
    matches = F.col(detector.kind)
    gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches)).alias("gap")

    def parse_match(pair: Column, match_index: Column) -> Column:
        match = pair[detector.kind]
        value = (
            F.regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            match_index.alias("match_no"),
            (F.length(pair["gap"]) + F.length(match)).alias("advance"),
            F.length(match).alias("match_length"),
            (F.instr(F.reverse(match), F.reverse(value)) - 1).alias("tail"),
            F.when(F.length(value) >= detector.min_length, value).alias("value"),
        )

    return F.when(
        F.size(matches) > 0, F.transform(F.arrays_zip(matches, gaps), parse_match)
    ).otherwise(F.array())


def _scan_documents(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    rule: SecretScanConfig,
) -> DataFrame:
    """Return one row per match, reading each text once. A document with no matches gets a row with a null ``kind``."""
    metadata_cols = ["row_no", "doc_id", "repository", "owner"]
    normalized_docs = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        doc_id(),
        as_column(repository).cast("string").alias("repository"),
        as_column(owner).cast("string").alias("owner"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    match_cols = {
        detector.kind: F.regexp_extract_all("text", F.lit(detector.pattern), 0)
        for detector in DETECTORS
    }
    parsed_matches = F.concat(
        *(_parse_matches(index, detector) for index, detector in enumerate(DETECTORS))
    )
    derived_cols = {
        "length": F.length("value"),
        "digest": F.sha2("value", 256),
        "looks_real": F.when(
            F.col("value").isNotNull(),
            _is_plausible_secret(F.col("value"), F.col("kind"), rule),
        ),
    }
    matches = (
        normalized_docs.withColumns(match_cols)
        .select(*metadata_cols, F.inline_outer(parsed_matches))
        .withColumns(derived_cols)
    )
    return stored(matches.drop("value"), "matches")


def _extract_candidates(matches: DataFrame) -> DataFrame:
    """Add absolute offsets, dropping values that are too short and extended candidates contained in a base candidate."""
    is_base = F.col("detector") < len(BASE_DETECTORS)
    end = F.sum("advance").over(
        Window.partitionBy("row_no", "detector").orderBy("match_no")
    ) - F.col("tail")
    max_base_end = F.max(F.when(is_base, F.col("end"))).over(
        Window.partitionBy("row_no").orderBy("start")
    )
    return (
        matches.filter(F.col("kind").isNotNull())
        .repartition("row_no")
        .withColumn("end", end)
        .filter(F.col("digest").isNotNull())
        .withColumns({"start": F.col("end") - F.col("length"), "is_base": is_base})
        .withColumn("match_start", F.col("end") + F.col("tail") - F.col("match_length"))
        .withColumn(
            "is_new", is_base | (F.col("end") > F.coalesce(max_base_end, F.lit(0)))
        )
        .filter("is_new")
    )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count the repositories, owners and rows for each digest.

    Each step uses map-side partial aggregation, so a widely copied example does not overload a single task.
    """
    row_count = F.sum("rows").alias("rows")
    return (
        candidates.groupBy("digest", "owner", "repository")
        .agg(F.count("*").alias("rows"))
        .groupBy("digest", "owner")
        .agg(F.count("*").alias("n_repositories"), row_count)
        .groupBy("digest")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
            row_count,
        )
    )


def scan_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    rule: SecretScanConfig = SecretScanConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` in its full text, sorted by offset and then by detector.

    Each secret has character offsets ``start`` and ``end`` (exclusive), its detector's ``kind`` and ``is_base``
    flag, the SHA-256 ``digest`` of its value, the ``n_repositories`` and ``n_owners`` counts for that value, and a
    ``verdict`` based on ``rule``. ``match_start`` is the offset of the full regex match, e.g. the variable name in
    an assignment. Spans of different kinds may overlap.

    Null text has no secrets. Null owners count as one owner, and null repositories as one repository per owner.
    Every input row produces an output row, even with a null or duplicate ID, and duplicate rows do not inflate
    either count. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    matches = _scan_documents(docs, repository, owner, rule)
    candidates = stored(_extract_candidates(matches), "candidates")
    is_example = (F.col("n_owners") >= rule.example_owners) & (
        F.col("n_repositories") >= rule.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_real"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    secret = F.struct(
        "start",
        "detector",
        "end",
        "kind",
        "is_base",
        "digest",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    findings = (
        join_salted(candidates, _aggregate_ownership(candidates), "digest", "rows")
        .withColumn("verdict", verdict)
        .filter(F.col("is_base") | (F.col("verdict") == "live"))
        .select("row_no", "doc_id", secret.alias("secret"))
    )
    sorted_secrets = F.transform(
        F.sort_array(F.collect_list("secret")), lambda s: s.dropFields("detector")
    )
    all_rows = findings.unionByName(
        matches.select("row_no", "doc_id"), allowMissingColumns=True
    )
    return (
        all_rows.groupBy("row_no", "doc_id")
        .agg(sorted_secrets.alias("secrets"))
        .drop("row_no")
    )
