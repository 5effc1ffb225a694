"""Detect passwords, keys and tokens in documents using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those candidates. A rule with no required trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm.arrays import bind_once, cumulative_sum
from strainline.llm.corpus import text_or_empty
from strainline.llm.joins import skew_join
from strainline.llm.trigram_index import (
    MATCH_ALL,
    TrigramIndex,
    document_key,
    extract_required_trigrams,
)
from strainline.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    ``group`` captures the secret and must end where the match ends; use a lookahead for trailing
    context. Matches are found left to right without overlap, then dropped if ``measured_group``
    (by default, the secret itself) is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    measured_group: int | None = None


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        measured_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:([^\s/@]{1,128}+)(?=@)", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (kind, start, end) structs.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Secrets are sorted by
    start offset, then by rule order, and matches from different rules may overlap. Null or empty
    text yields an empty array.

    Pass ``index`` to reuse an existing index of the same rows; otherwise one is built for the rules.
    """
    if len({rule.kind for rule in rules}) < max(len(rules), 1):
        raise ValueError("Give at least one rule, and each rule a kind of its own")
    if index is None:
        vocabulary = set().union(
            *(extract_required_trigrams(rule.pattern).trigrams for rule in rules)
        )
        index = TrigramIndex.of(docs, vocabulary)
    queries = {rule.kind: index.query_for(rule.pattern) for rule in rules}
    selective_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    candidates = materialize(index.candidates(selective_queries), "candidates")

    def rule_to_struct(order: int, rule: SecretRule) -> Column:
        measured_group = (
            rule.group if rule.measured_group is None else rule.measured_group
        )
        fields = asdict(rule) | {"measured_group": measured_group}
        return _literal_struct(
            **fields, order=order, everywhere=rule.kind not in selective_queries
        )

    applicable_rules = F.filter(
        F.array(*(rule_to_struct(order, rule) for order, rule in enumerate(rules))),
        lambda rule: rule["everywhere"] | F.array_contains("met", rule["kind"]),
    )
    spans = F.sort_array(
        F.flatten(
            F.transform(applicable_rules, lambda rule: _spans(F.col("text"), rule))
        )
    )
    secrets = F.transform(
        spans, lambda s: _literal_struct(kind=s["kind"], start=s["start"], end=s["end"])
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"), document_key())
    joined = skew_join(texts, candidates, ["doc_key"], "postings", "left")
    return joined.select("doc_id", secrets.alias("secrets"))


def _spans(text: Column, rule: Column) -> Column:
    """Return the spans of the secrets that a rule matches in the text.

    Spark does not expose match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them.
    """

    def get_group_lengths(group: Column) -> Column:
        matches = F.regexp_extract_all(text, rule["pattern"], group)
        return F.transform(matches, lambda match: F.length(match))

    def build_span(length: Column, end: Column) -> Column:
        return _literal_struct(
            start=end - length, order=rule["order"], end=end, kind=rule["kind"]
        )

    def null_if_too_short(span: Column, length: Column) -> Column:
        return F.when(length >= rule["min_length"], span)

    def locate_matches(match_lengths: Column) -> Column:
        gaps = F.slice(F.split(text, rule["pattern"]), 1, F.size(match_lengths))
        ends = cumulative_sum(
            F.zip_with(gaps, match_lengths, lambda gap, length: F.length(gap) + length)
        )
        spans = F.zip_with(get_group_lengths(rule["group"]), ends, build_span)
        nullable_spans = F.zip_with(
            spans, get_group_lengths(rule["measured_group"]), null_if_too_short
        )
        valid_spans = F.filter(nullable_spans, lambda span: span.isNotNull())
        return F.when(F.size(match_lengths) > 0, valid_spans).otherwise(F.array())

    return bind_once(get_group_lengths(F.lit(0)), locate_matches)


def _literal_struct(**fields) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
