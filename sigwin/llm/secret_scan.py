"""Detect credentials and classify them by how widely they are shared.

An example key from a tutorial is copied by many unrelated owners, while a real key has a single owner, even if it
appears in many of their repositories. Each candidate is therefore hashed, and distinct repositories and owners are
counted per hash across the corpus. The scan emits only hashes and offsets, never raw secrets or text, and uses only
built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    log2,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sigwin.functions.arrays import let
from sigwin.llm.documents import (
    join_by_document_key,
    prepare_join_side,
    explode_with_document_key,
)
from sigwin.runtime import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The secret is capture group ``group`` and must have at least ``min_length`` characters. Matches of a ``base`` rule
    are always reported, other matches only if classified as live. Only texts that contain ``marker`` are searched.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 0
    base: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", marker="AKIA", base=True),
    SecretRule("hex", r"[0-9a-f]{16,}", base=True),
    SecretRule(
        "service_token",
        r"\b(?:gh[pousr]|github_pat|npm|[rs]k_live)_[A-Za-z0-9_]{20,}",
        marker="_",
    ),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", marker="xox"),
    SecretRule("maps_key", r"\bAIza[A-Za-z0-9_-]{35}", marker="AIza"),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", marker="eyJ"
    ),
    SecretRule(
        "url_password",
        r"(?<=://)[^\s:/@]++:([^\s/@]++)(?=@)",
        marker="://",
        group=1,
        min_length=8,
    ),
    SecretRule(
        "private_key",
        r"(?<=PRIVATE KEY-----)\s++([A-Za-z0-9+/=\s]{40,}+)(?=-----END)",
        marker="-----END",
        group=1,
    ),
)


@dataclass(frozen=True)
class VerdictThresholds:
    """Thresholds for classifying a candidate as an example, a live secret or a placeholder.

    A candidate is an example if it has at least ``min_owners`` owners, or multiple owners and at least
    ``min_repositories`` repositories. Otherwise it is live if it has at least ``min_entropy`` bits of entropy per
    character, mixes character classes and contains no common placeholder string.
    """

    min_owners: int = 3
    min_repositories: int = 10
    min_entropy: float = 2.75

    def looks_random(self, secret: Column) -> Column:
        def add_entropy_term(acc: Column, character: Column) -> Column:
            probability = 1 - length(replace(secret, character)) / length(secret)
            return acc - probability * log2(probability)

        entropy = aggregate(
            array_distinct(split(secret, "")), lit(0.0), add_entropy_term
        )
        n_char_classes = sum(
            secret.rlike(char_class).cast("int")
            for char_class in ("[a-z]", "[A-Z]", "[0-9]")
        )
        is_placeholder = secret.rlike(
            "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{5}|12345678"
        )
        return (n_char_classes > 1) & ~is_placeholder & (entropy >= self.min_entropy)

    def verdict(self) -> Column:
        n_owners = col("n_owners")
        n_repositories = col("n_repositories")
        is_example = (n_owners >= self.min_owners) | (n_owners > 1) & (
            n_repositories >= self.min_repositories
        )
        return (
            when(is_example, EXAMPLE)
            .when(col("looks_random"), LIVE)
            .otherwise(PLACEHOLDER)
        )


def _extract_rule_matches(rule_index: int, rule: SecretRule) -> Column:
    """Extract a text's matches for one rule, each with its end offset relative to the end of the previous match."""
    text = col("text")

    def build_match_struct(match: Column, gap: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            length(match[0]).alias("length"),
            (length(gap) + length(match[0])).alias("advance"),
            match[1].alias("secret"),
        )

    def locate_matches(matches: Column) -> Column:
        secrets = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        match_secret_pairs = zip_with(
            matches, secrets, lambda match, secret: array(match, secret)
        )
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        return when(
            size(matches) > 0, zip_with(match_secret_pairs, gaps, build_match_struct)
        )

    rule_matches = let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)
    return coalesce(when(text.contains(rule.marker), rule_matches), array())


def find_candidates(
    docs: DataFrame,
    repository: str,
    owner: str,
    rules: Sequence[SecretRule] = RULES,
    thresholds: VerdictThresholds = VerdictThresholds(),
) -> DataFrame:
    """Return one row per match: ``document``, ``repository``, ``owner``, the ``rule`` index, ``start`` and ``end`` in
    code points, ``secret_hash`` (SHA-256) and ``looks_random``."""
    key_cols = ["document", "repository", "owner"]
    all_rule_matches = concat(
        *(
            _extract_rule_matches(rule_index, rule)
            for rule_index, rule in enumerate(rules)
        )
    )
    matches = explode_with_document_key(
        docs, all_rule_matches, repository=col(repository), owner=col(owner)
    )
    secret = col("secret")
    hashed = matches.select(*key_cols, "place", "found.*").withColumns(
        {
            "is_long_enough": length(secret)
            >= lit([rule.min_length for rule in rules])[col("rule")],
            "secret_hash": sha2(secret, 256),
            "looks_random": thresholds.looks_random(secret),
        }
    )
    cumulative_window = (
        Window.partitionBy(*key_cols, "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        hashed.drop("secret")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .filter("is_long_enough")
    )
    return with_offsets.selectExpr(
        *key_cols, "rule", "end - length AS start", "end", "secret_hash", "looks_random"
    )


def count_secret_ownership(candidates: DataFrame) -> DataFrame:
    """Return ``n_repositories`` and ``n_owners`` for each ``secret_hash``. Null counts as one repository or owner.

    Every step uses partial aggregation, so a secret that appears in every document does not cause task skew.
    """
    ownership = candidates.select("secret_hash", "owner", "repository").distinct()
    by_owner = ownership.groupBy("secret_hash", "owner").count()
    return by_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def with_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    rules: Sequence[SecretRule] = RULES,
    thresholds: VerdictThresholds = VerdictThresholds(),
) -> DataFrame:
    """Add or replace the ``secrets`` array column, sorted by start offset and then by rule order.

    Each element has ``start``, ``end``, ``kind``, ``base``, ``verdict``, ``n_repositories``, ``n_owners`` and
    ``secret_hash``. ``repository`` and ``owner`` are column names in ``docs``; null is treated as a regular value.
    Null and empty texts have no secrets. Duplicate rows get the same secrets and do not inflate the ownership counts.
    Rows with a null id are also scanned, long texts are not truncated, and an empty table returns no rows.
    """
    candidates = materialize(
        find_candidates(docs, repository, owner, rules, thresholds)
    )
    classified = candidates.join(
        prepare_join_side(count_secret_ownership(candidates), 112), "secret_hash"
    ).withColumns(
        {
            "kind": lit([rule.kind for rule in rules])[col("rule")],
            "base": lit([rule.base for rule in rules])[col("rule")],
            "verdict": thresholds.verdict(),
        }
    )
    span = struct(
        "start",
        "rule",
        "end",
        "kind",
        "base",
        "verdict",
        "n_repositories",
        "n_owners",
        "secret_hash",
    )
    spans = transform(
        array_sort(collect_set(span)), lambda finding: finding.dropFields("rule")
    )
    reported = (
        classified.filter(col("base") | (col("verdict") == LIVE))
        .groupBy("document")
        .agg(spans.alias("secrets"))
    )
    return join_by_document_key(docs, reported, 64 + 176 * size("secrets")).withColumn(
        "secrets", coalesce("secrets", array())
    )
