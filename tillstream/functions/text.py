"""Tokenisation, matching, highlighting and relevance scoring for mixed Han and Latin text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    concat,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    transform,
    trim,
    when,
)

# A token is one Han character, or a run of other letters and digits.
_TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
_SEPARATOR_PATTERN = r"[^\p{IsHan}\p{L}\p{N}]+"

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
BM25_SATURATION = 1.2
BM25_LENGTH_WEIGHT = 0.75

SCORE_DECIMALS = 6


def lower_case(text: Column | str) -> Column:
    """Lower-case each character independently, preserving token boundaries.

    Plain ``lower`` expands a dotted capital I to two characters and maps a capital sigma
    differently depending on its context.
    """
    return lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))


def tokens(text: Column | str) -> Column:
    """Split text into lower-cased tokens, preserving order and duplicates."""
    return regexp_extract_all(lower_case(text), lit(_TOKEN_PATTERN), 0)


def query_tokens(query: str) -> Column:
    """Return the distinct tokens of ``query`` as a constant array."""
    return array_distinct(tokens(lit(query)))


def matches_all(text: Column | str, query: str) -> Column:
    """Check whether text contains every query token. A query with no tokens matches nothing.

    Tokenisation is expensive, so a substring prefilter rejects most rows first.
    """
    query_terms = query_tokens(query)
    lookahead_pattern = concat(
        lit(r"(?s)\A(?=.*"), array_join(query_terms, ")(?=.*"), lit(")")
    )
    might_match = (size(query_terms) > 0) & rlike(lower_case(text), lookahead_pattern)
    return might_match & (size(array_except(query_terms, tokens(text))) == 0)


def matches_any(text: Column | str, query: str) -> Column:
    """Check whether text contains at least one query token."""
    query_terms = query_tokens(query)
    might_match = rlike(lower_case(text), array_join(query_terms, "|"))
    return might_match & arrays_overlap(tokens(text), query_terms)


def highlight(text: Column | str, query: str) -> Column:
    """Return the full text with each occurrence of a query token wrapped in ``<em>`` tags."""
    query_terms = query_tokens(query)

    def highlight_segment(segment: Column) -> Column:
        highlighted = concat(lit("<em>"), segment, lit("</em>"))
        return when(
            array_contains(query_terms, lower_case(segment)), highlighted
        ).otherwise(segment)

    segments = regexp_extract_all(
        text, lit(f"{_TOKEN_PATTERN}|{_SEPARATOR_PATTERN}"), 0
    )
    return array_join(transform(segments, highlight_segment), "")


def normalise_search_term(text: Column | str) -> Column:
    """Lower-case and trim text, collapsing whitespace to single spaces."""
    return trim(regexp_replace(lower_case(text), r"\p{IsWhite_Space}+", " "))


def bm25(
    term_freq: Column,
    doc_length: Column,
    doc_freq: Column,
    num_docs: Column,
    avg_doc_length: Column,
) -> Column:
    """Compute one term's contribution to a document's BM25 score (Robertson and Zaragoza, 2009).

    The term occurs ``term_freq`` times in a document of ``doc_length`` tokens, and appears in
    ``doc_freq`` of the ``num_docs`` documents in the corpus.
    """
    idf = log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = (
        1 - BM25_LENGTH_WEIGHT + BM25_LENGTH_WEIGHT * doc_length / avg_doc_length
    )
    return (
        idf
        * (BM25_SATURATION + 1)
        * term_freq
        / (term_freq + BM25_SATURATION * length_norm)
    )


def rounded_score_desc(score: Column | str) -> Column:
    """Return a descending sort expression, rounded so floating-point noise does not break ties."""
    return F.round(score, SCORE_DECIMALS).desc()
