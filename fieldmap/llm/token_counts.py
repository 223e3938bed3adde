"""Token counts of whole documents.

Most words of a text are one token.  Which vocabulary strings encode alone as
one token is proven once, with the tokenizer itself.  Counting then splits a
text with the tokenizer's own pattern, adds one for every proven string, and
leaves only the others to the tokenizer's merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Split pattern of byte-level BPE vocabularies, with its character classes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
#: Characters whose classes are the same in every Unicode version in use: up to
#: Cyrillic, Latin additions, punctuation, kana and ideographs.
SETTLED = re.compile(r"[\x00-\u0530\u1e00-\u1eff\u2000-\u2064\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5]*")
#: A text may be cut here: no piece of the pattern goes on after a word's end.
CUT = re.compile(r"(?<=[a-z0-9])[ \n]")


@cache
def split_pattern() -> re.Pattern:
    """The split pattern over the settled characters, its classes spelled out as ranges."""
    settled = [c for c in map(chr, range(0x10000)) if SETTLED.fullmatch(c)]
    ranges = {}
    for name, pattern in CLASSES.items():
        inside = regex.compile(pattern)
        runs: list[list[int]] = []
        for code in (ord(c) for c in settled if inside.match(c)):
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
        ranges[name] = "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in runs)
    return re.compile(SPLIT.format(**ranges))


class Lengths(dict):
    """Tokens of a word: 1 for proven strings, else what the merges give, remembered."""

    def __init__(self, whole: frozenset[str], merge, most: int = 1 << 20):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.merge, self.most = whole, merge, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[word] = n = self.merge(word)
        return n


class TokenCounter:
    """Counts tokens as ``encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, definition: str, whole: frozenset[str] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(definition)
        split = settings.get("pre_tokenizer") or {}
        added = settings.get("added_tokens") or []
        odd = ("single_word", "lstrip", "rstrip", "normalized")
        #: Other kinds of tokenizer encode every text themselves.
        self.shortcut = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not settings.get("normalizer") and settings["model"]["type"] == "BPE"
            and not any(token[k] for token in added for k in odd)
        )
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added) or r"(?!)")
        if self.shortcut:
            self.split = split_pattern()
            self.letters = self._letters()
            self.lengths = Lengths(self.prove() if whole is None else whole, self.merge)

    def _letters(self) -> dict[int, str]:
        """The letter that stands for each byte in a byte-level vocabulary.

        Printable Latin-1 characters stand for themselves, the other bytes for
        the letters from 256 on.
        """
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        return {b: chr(256 + k) for k, b in enumerate(hidden)}

    def merge(self, word: str) -> int:
        return len(self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters)))

    def prove(self) -> frozenset[str]:
        """Vocabulary strings that the pattern keeps whole and that encode alone as one token."""
        ids = [[i] for i in range(self.tokenizer.get_vocab_size())]
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        texts = [t for t in texts if SETTLED.fullmatch(t) and self.split.findall(t) == [t] and not self.special.search(t)]
        codes = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return frozenset(t for t, code in zip(texts, codes, strict=True) if len(code.ids) == 1)

    def pieces(self, text: str, size: int = 1 << 20) -> Iterator[str]:
        """Parts of a text between special tokens, cut so that splitting one needs little memory."""
        for part in self.special.split(text):
            start = 0
            while start < len(part):
                cut = CUT.search(part, start + size)
                end = cut.start() if cut else len(part)
                yield part[start:end]
                start = end

    def count(self, text: str) -> int:
        if not self.shortcut or not SETTLED.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        special = sum(1 for _ in self.special.finditer(text))
        return special + sum(sum(map(self.lengths.__getitem__, self.split.findall(p))) for p in self.pieces(text))


def token_counts(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text column; 0 for a null or empty text.

    No begin, end or added special tokens count.  The strings of special tokens
    inside a text count as the tokenizer treats them by default, as one token.
    The vocabulary file is read once here; tasks get it with the proven strings.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    counter = TokenCounter(definition)
    shared = spark.sparkContext.broadcast((definition, counter.lengths.whole if counter.shortcut else None))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pa.array([counter.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return count(text)
