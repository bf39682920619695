"""Text expressions: hashtag and mention extraction and text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a hashtag piece: double quote, brackets and comma.
HASHTAG_PUNCTUATION = '"[],'

# Java regex class of ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = r" \t\n\x0B\f\r"


def hashtag_pieces(hashtags: Column) -> Column:
    """The raw pieces of the hashtags text split at every single space; null stays null."""
    return F.split(hashtags, " ")


def hashtag_tags(hashtags: Column, fold_case: bool = False) -> Column:
    """Cleaned tags of a hashtags text: drop empty and 'NA' pieces, strip '"[],', prefix '#'."""
    kept = F.filter(hashtag_pieces(hashtags), lambda p: (p != "") & (p != "NA"))
    tags = F.transform(kept, lambda p: F.concat(F.lit("#"), F.translate(p, HASHTAG_PUNCTUATION, "")))
    if fold_case:
        tags = F.transform(tags, lambda t: F.lower(t))
    return tags


def mention_handles(text: Column, keep_empty: bool = True, anywhere: bool = False) -> Column:
    """Handles mentioned in a text.

    Pieces are split at single spaces; pieces starting with '@' give the first run of ASCII
    letters, digits or underscores after an '@', or '' when there is none. With anywhere=True
    every '@handle' in the text counts, whatever precedes it.
    """
    if anywhere:
        return F.regexp_extract_all(text, F.lit(r"@([A-Za-z0-9_]+)"), 1)
    pieces = F.filter(F.split(text, " "), lambda p: p.startswith("@"))
    handles = F.transform(pieces, lambda p: F.regexp_extract(p, r"@([A-Za-z0-9_]+)", 1))
    if not keep_empty:
        handles = F.filter(handles, lambda h: h != "")
    return handles


def strip_mentions_and_links(text: Column) -> Column:
    """Sentiment normalisation: delete '@handle' runs, lower-case, delete 'http...' and 'www...'."""
    t = F.regexp_replace(text, r"@[A-Za-z0-9_]+", "")
    t = F.lower(t)
    t = F.regexp_replace(t, r"http\S+", "")
    return F.regexp_replace(t, r"www\S+", "")


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(text, F.lit(r"[^" + WHITESPACE + r"]+"), 0)
