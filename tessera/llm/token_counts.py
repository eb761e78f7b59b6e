"""Count a text's byte-pair tokens without making their identifiers.

Each pre-token starts as its bytes. A heap holds the adjacent pairs that have a merge rule,
and a linked list the symbols left; the pair of lowest rank merges until none is left. The
count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: Contractions, words, numbers and other characters, each with one leading space, and
#: white space; white space before a word leaves its last character to the word.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: White space that does not stand alone between two words.
UNEVEN_SPACE = re.compile(r"\s\s|^\s|\s$")

#: How many counts a worker remembers, and the longest word among them.
REMEMBERED = 1_500_000
REMEMBERED_LENGTH = 40


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take the characters
    from U+0100 on in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The merge rules and special tokens of a byte-level vocabulary file (.json).

    ``merges`` maps two adjacent symbols to the rule's rank and the symbol they become.
    Symbols are numbered: bytes first, then the results of the rules.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        number = byte_symbols()
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, rule in enumerate(content["model"]["merges"]):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            joined = number.setdefault(left + right, len(number))
            self.merges.setdefault((number[left], number[right]), (rank, joined))
        self.special = [token["content"] for token in content["added_tokens"]]


def merged_length(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many symbols are left once no rule applies; equal ranks merge from the left."""
    last = left = len(symbols)
    rule_of = merges.get
    heap = [(rule[0], i) for i, rule in enumerate(map(rule_of, zip(symbols, symbols[1:]))) if rule]
    if not heap:
        return left
    heapify(heap)
    following = list(range(1, last + 1))
    previous = list(range(-1, last - 1))
    symbols.append(-1)
    while heap:
        rank, i = heappop(heap)
        j = following[i]
        rule = rule_of((symbols[i], symbols[j]))
        if rule is None or rule[0] != rank:
            continue  # one of the two has merged with another symbol since
        symbols[i] = joined = rule[1]
        symbols[j] = -1
        left -= 1
        following[i] = after = following[j]
        if after < last:
            previous[after] = i
            if rule := rule_of((joined, symbols[after])):
                heappush(heap, (rule[0], i))
        before = previous[i]
        if before >= 0 and (rule := rule_of((symbols[before], joined))):
            heappush(heap, (rule[0], before))
    return left


class _Counts(dict):
    """Remembers what ``count`` returns for short words."""

    def __init__(self, count):
        self.count = count

    def __missing__(self, word: str) -> int:
        found = self.count(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of words it has seen."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]], special: list[str]):
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.pre_tokens = _Counts(lambda word: merged_length(list(word.encode("utf-8")), merges))
        self.words = _Counts(lambda word: self._count(word if word[0] == "\n" else " " + word))

    def count(self, text: str) -> int:
        """The tokens of a text; each special token in it counts as one."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_part, parts))

    def _count(self, text: str) -> int:
        return sum(map(self.pre_tokens.__getitem__, PRE_TOKENS.findall(text)))

    def _count_part(self, text: str) -> int:
        if UNEVEN_SPACE.search(text):
            return self._count(text)
        # Here no pre-token reaches across a space or line feed, so each word counts alone.
        first, *words = text.replace("\n", " \n").split(" ")
        return self._count(first) + sum(map(self.words.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The size in bytes and in tokens of every row's whole text.

    ``vocabulary`` is a byte-level vocabulary file that the caller can read. Its special
    tokens count as one each where they occur in a text. A null text counts as empty;
    repeated rows are counted alike; other columns are ignored.
    """
    rules = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary(vocabulary)))
    rows = docs.select(docs[id_column].alias(id_column), docs[text_column].alias("text"))
    kind = rows.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept with the rules, so that all tasks of a worker process share what it remembers.
        if "counter" not in rules.value:
            rules.value["counter"] = TokenCounter(rules.value["merges"], rules.value["special"])
        counter = rules.value["counter"]
        for batch in batches:
            found = np.zeros(len(batch), np.int64)
            for row, text in enumerate(batch.column(1)):
                if text.is_valid:
                    found[row] = counter.count(text.as_buffer().to_pybytes().decode("utf-8", "replace"))
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(found)],
                                             [id_column, "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long")
