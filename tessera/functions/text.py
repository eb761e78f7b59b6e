"""Column expressions for the word rules shared by every text job.

* A line is split at every single space U+0020; empty pieces are tokens too.
* A word is a token with eight punctuation characters deleted, then lowercased with
  Spark's full Unicode case mapping (final sigma and dotted capital I included).
  Nothing else is changed: tabs, carriage returns, accents and other punctuation stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters deleted from a token to make a word: . , : " ' ( ) ;
DELETED_PUNCTUATION = ".,:\"'();"

# Records may hold several lines; tokens never span a line break.
LINE_BREAK = "\n"
TOKEN_SEPARATOR = " "

# Separating on either a space or a line break gives the same pieces as splitting a text
# into lines and every line at its spaces, in one pass.
_TOKEN_OR_LINE_BREAK = "[ \n]"


def split_lines(text: Column) -> Column:
    """The lines of a text, as an array; a text without a line break is one line."""
    return F.split(text, LINE_BREAK, -1)


def split_tokens(line: Column) -> Column:
    """The tokens of one line, keeping empty tokens (k spaces give k + 1 tokens)."""
    return F.split(line, TOKEN_SEPARATOR, -1)


def text_tokens(text: Column) -> Column:
    """All tokens of a multi-line text in order, without keeping line numbers."""
    return F.split(text, _TOKEN_OR_LINE_BREAK, -1)


def normalize_word(token: Column) -> Column:
    """Delete the eight punctuation characters, then lowercase."""
    return F.lower(F.translate(token, DELETED_PUNCTUATION, ""))


def word_initial(word: Column) -> Column:
    """The first code point of a word; '' for the empty word."""
    return F.substring(word, 1, 1)


def word_length(word: Column) -> Column:
    """Length in Unicode code points (a decomposed accent adds one)."""
    return F.length(word)
