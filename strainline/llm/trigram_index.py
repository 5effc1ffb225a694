"""An inverted trigram index for finding the candidate documents that a regex could match.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII, so one index supports both case-sensitive and case-insensitive patterns.
"""

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm.corpus import text_or_empty
from strainline.sources.scratch import materialize

# A subexpression that can match more strings than this is treated as matching anything.
_MAX_ALTERNATIVES = 8

# Patterns use Java syntax, and Python parses these constructs differently: nested character classes
# and their intersections, \v, octal escapes, and the Unicode-case and comments flags.
_INCOMPATIBLE_REGEX_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR of trigrams and subqueries. An empty AND matches every document."""

    needs_all: bool
    terms: tuple["str | TrigramQuery", ...]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def within(self, vocabulary: Collection[str]) -> "TrigramQuery":
        """Restrict the query to a vocabulary, treating out-of-vocabulary trigrams as present."""
        terms = [
            (
                (t if t in vocabulary else MATCH_ALL)
                if isinstance(t, str)
                else t.within(vocabulary)
            )
            for t in self.terms
        ]
        return _all_of(terms) if self.needs_all else _any_of(terms)

    def met_by(self, trigrams: Column) -> Column:
        """Return a boolean column that is true when an array of trigrams satisfies the query."""
        predicates = (
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.met_by(trigrams)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, F.lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())


def _all_of(terms: Iterable) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def extract_required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_concatenation(regex_syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


# Analysis result for a subexpression: the exact set of strings it can match, or a query that all
# of its matches satisfy.
_MatchInfo = frozenset[str] | TrigramQuery
_EMPTY_STRING = frozenset([""])


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(s[n : n + 3] for n in range(len(s) - 2)) for s in sorted(known)
    )


def _analyse_concatenation(nodes: Iterable[tuple]) -> _MatchInfo:
    conjuncts, strings = [], _EMPTY_STRING
    for match_info in (
        _analyse_regex_node(opcode.name, argument) for opcode, argument in nodes
    ):
        if isinstance(match_info, TrigramQuery):
            conjuncts, strings = [
                *conjuncts,
                _to_query(strings),
                match_info,
            ], _EMPTY_STRING
        elif len(strings) * len(match_info) > _MAX_ALTERNATIVES:
            conjuncts, strings = [*conjuncts, _to_query(strings)], match_info
        else:
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in match_info
            )
    return _all_of([*conjuncts, _to_query(strings)]) if conjuncts else strings


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        if len(strings := frozenset().union(*branches)) <= _MAX_ALTERNATIVES:
            return strings
    return _any_of(map(_to_query, branches))


def _analyse_regex_node(opcode: str, argument) -> _MatchInfo:
    match opcode, argument:
        case "LITERAL", code if code < 128:
            return frozenset([chr(code).lower()])
        case "RANGE", (first, last) if last - first < _MAX_ALTERNATIVES:
            return _analyse_alternation(
                [
                    _analyse_regex_node("LITERAL", code)
                    for code in range(first, last + 1)
                ]
            )
        case "IN", members:
            return _analyse_alternation(
                [_analyse_regex_node(member.name, value) for member, value in members]
            )
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_concatenation(branch) for branch in branches]
            )
        case "SUBPATTERN", (*_, subpattern):
            return _analyse_concatenation(subpattern)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyse_alternation(
                    [_EMPTY_STRING, _analyse_concatenation(subpattern)]
                )
            return (
                _to_query(_analyse_concatenation(subpattern))
                if min_count
                else MATCH_ALL
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _EMPTY_STRING
    return MATCH_ALL


def document_key() -> Column:
    """Return the hash key that identifies a row in the postings. Collisions only add candidates."""
    return F.xxhash64("doc_id", text_or_empty()).alias("doc_key")


@dataclass(frozen=True)
class TrigramIndex:
    """An index of (``trigram``, ``doc_key``) postings, optionally restricted to a vocabulary."""

    postings: DataFrame
    vocabulary: frozenset[str] | None

    @classmethod
    def of(
        cls, docs: DataFrame, vocabulary: Collection[str] | None = None
    ) -> "TrigramIndex":
        """Build an index of the documents.

        If the patterns are known, pass their trigrams as ``vocabulary`` for a much smaller index.
        """
        vocabulary = None if vocabulary is None else frozenset(vocabulary)
        trigram_pattern = (
            r"\p{ASCII}{3}"
            if vocabulary is None
            else _build_trie_pattern(vocabulary) or "(?!)"
        )
        matches = F.regexp_extract_all(
            text_or_empty(), F.lit(f"(?i)(?=({trigram_pattern}))"), 1
        )
        trigrams = F.array_distinct(
            F.transform(F.array_distinct(matches), lambda t: F.lower(t))
        )
        postings = docs.select(document_key(), trigrams.alias("trigrams"))
        postings = postings.select(
            F.explode_outer("trigrams").alias("trigram"), "doc_key"
        )
        return cls(
            materialize(postings.sortWithinPartitions("trigram"), "postings"),
            vocabulary,
        )

    def query_for(self, pattern: str) -> TrigramQuery:
        """Return the pattern's trigram query, restricted to this index's vocabulary."""
        query = extract_required_trigrams(pattern)
        return query if self.vocabulary is None else query.within(self.vocabulary)

    def candidates(self, queries: Mapping[str, TrigramQuery]) -> DataFrame:
        """Intersect posting lists to find each ``doc_key`` that satisfies at least one query.

        ``met`` lists the names of the satisfied queries. ``postings`` counts the key's postings for
        the queried trigrams, which is an upper bound on the number of rows with that key.
        """
        query_trigrams = sorted(
            set().union(*(query.trigrams for query in queries.values()))
        )
        matched_names = (
            F.when(query.met_by(F.col("held")), name) for name, query in queries.items()
        )
        return (
            self.postings.filter(F.col("trigram").isin(query_trigrams))
            .groupBy("doc_key")
            .agg(F.collect_set("trigram").alias("held"), F.count("*").alias("postings"))
            .withColumn(
                "met", F.array_compact(F.array(*matched_names).cast("array<string>"))
            )
            .filter(F.size("met") > 0)
            .select("doc_key", "met", "postings")
        )


def _build_trie_pattern(strings: Collection[str]) -> str:
    """Build a trie regex for equal-length strings, so each shared prefix is tested only once."""
    branches = [
        rf"\x{ord(first_char):02x}{_build_trie_pattern([string[1:] for string in group])}"
        for first_char, group in groupby(
            sorted(filter(None, strings)), operator.itemgetter(0)
        )
    ]
    if len(branches) < 2:
        return "".join(branches)
    return f"(?=[{''.join(branch[:4] for branch in branches)}])(?:{'|'.join(branches)})"
