"""Byte-pair encoding and decoding of whole texts as a stream, in constant memory.

Whether two symbols of a word merge can depend on symbols to their right, but only on
so many: every influence passes from a merge to a later one beside it, and such chains
are bounded by the merge list.  The encoder computes this lookahead once, holds back only
that much of a word, and emits every token that can no longer change.  The decoder turns
ids into bytes and bytes into characters, and keeps at most one unfinished character.

Fits vocabularies with word ends, whose words never reach across white space.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from riskloom.llm.arrow import add_columns
from riskloom.llm.tokens import byte_symbols

VOCABULARY = "word_bpe_49k.json"
#: Characters of a text split into words at once, and of a word without white space normalised at once.
BLOCK = 1 << 18
#: Words whose ids a worker keeps, twice over.
WORDS_KEPT = 300_000


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols after a token's end that decide whether the token is final.

    A merge that depends on what follows a text reaches at most its own length back from
    the end.  It can only change merges of lower priority whose right part starts with
    its left part, which reach back further by their own left part.
    """
    size: dict[str, int] = {}
    first_part: dict[str, str] = {}
    reach: dict[str, int] = {}
    for left, right in merges:
        size[left + right] = size.get(left, 1) + size.get(right, 1)
        back, part = size[left + right] - 1, right
        while part:
            back = max(back, size.get(left, 1) + reach.get(part, 0))
            part = first_part.get(part)
        first_part[left + right] = left
        reach[left] = max(reach.get(left, 0), back)
    return max(reach.values(), default=1)


class WordTransducer:
    """Encodes one word that arrives in parts, holding a bounded number of its symbols."""

    def __init__(self, inside: BPE, ending: BPE, lookahead: int):
        self.inside, self.ending, self.lookahead = inside, ending, lookahead
        self.held = ""

    def push(self, symbols: str) -> list[int]:
        """Ids that no further symbol can change."""
        ids, window, start, self.held = [], 4 * self.lookahead, 0, self.held + symbols
        while len(self.held) - start > window:
            final = start + window - self.lookahead
            for token in self.inside.tokenize(self.held[start:start + window]):
                if start + len(token.value) > final:
                    break
                start += len(token.value)
                ids.append(token.id)
        self.held = self.held[start:]
        return ids

    def end(self) -> list[int]:
        """Ids of the symbols held back, the last of which ends the word."""
        return [token.id for token in self.ending.tokenize(self.held)]


class Recent(dict):
    """Values computed on first use, kept in two generations of at most ``limit`` keys."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class StreamingEncoder:
    """Ids of whole texts, special strings included, as the tokenizers library gives them."""

    def __init__(self, path: str, block: int = BLOCK, words_kept: int = WORDS_KEPT):
        tokenizer = Tokenizer.from_file(path)
        model = json.loads(tokenizer.to_str())["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        self.inside, self.ending = BPE(vocab=model["vocab"], merges=merges), tokenizer.model
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t.content: number for number, t in tokenizer.get_added_tokens_decoder().items()}
        self.special_split = re.compile("|".join(
            f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.block = block
        self.marks = {c: self._spelled(c) for c in ".,"}
        self.words = Recent(self._encode_word, words_kept)

    def _spelled(self, symbols: str) -> list[int]:
        return [token.id for token in self.ending.tokenize(symbols)]

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a run of characters without spaces."""
        if word.isascii() and word.isalpha() and len(word) <= 4 * self.lookahead:
            return self._spelled(word.lower())
        if word[-1:] in self.marks and word[:-1].isalpha() and len(word) <= self.block:
            return self.words[word[:-1]] + self.marks[word[-1]]
        return list(chain.from_iterable(self._encode_long(word)))

    def _may_cut(self, text: str, at: int) -> bool:
        """Whether both sides of a place normalise and split into words independently, but for a word that goes on."""
        return (unicodedata.category(text[at])[0] in "LNPS" and not "ᄀ" <= text[at] <= "ᇿ"
                and "'" not in text[max(0, at - 3):at + 1])

    def _encode_long(self, text: str) -> Iterator[list[int]]:
        word, start, before = None, 0, ""
        while start < len(text):
            end = start + self.block
            while end < len(text) and not self._may_cut(text, end):
                end += 1
            plain = self.normalize(text[start:end])
            goes_on = bool(before and plain) and [at for _, at in self.split(before + plain[0])] == [(0, 2)]
            for symbols, _ in self.split(plain):
                if word and not goes_on:
                    yield word.end()
                    word = None
                word = word or WordTransducer(self.inside, self.ending, self.lookahead)
                yield word.push(symbols)
                goes_on = False
            start, before = end, plain[-1:]
        if word:
            yield word.end()

    def stream(self, text: str | None) -> Iterator[list[int]]:
        """The ids of a text in order, a block of the text at a time."""
        for part in self.special_split.split(text or ""):
            if part in self.special:
                yield [self.special[part]]
                continue
            start = 0
            while part and start < len(part):
                end = part.find(" ", start + self.block)
                end = len(part) if end < 0 else end
                words = part[start:end].replace("\n", " ").split(" ")
                if len(words) == 1 and len(words[0]) > self.block:
                    yield from self._encode_long(words[0])
                else:
                    yield list(chain.from_iterable(map(self.words.__getitem__, words)))
                start = end + 1


class StreamingDecoder:
    """Turns ids into text as they come; unfinished characters wait for their last byte."""

    def __init__(self, spellings: dict[int, bytes], between: bytes = b""):
        self.spellings, self.between, self.started = spellings, between, False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: Iterable[int]) -> str:
        found = [self.spellings[i] for i in ids if i in self.spellings]
        if not found:
            return ""
        lead, self.started = self.between if self.started else b"", True
        return self.characters.decode(lead + self.between.join(found))

    def end(self) -> str:
        return self.characters.decode(b"", final=True)


def library_spellings(path: str) -> dict[int, bytes]:
    """Every id as its vocabulary entry, which the library joins with spaces."""
    return {number: token.encode() for token, number in Tokenizer.from_file(path).get_vocab().items()}


def readable_spellings(path: str) -> dict[int, bytes]:
    """Every id as the bytes it stands for, with a space for a word's end."""
    tokenizer = Tokenizer.from_file(path)
    end = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or "\0"
    special = set(tokenizer.get_added_tokens_decoder())
    byte_of = {chr(symbol): bytes([byte]) for byte, symbol in byte_symbols().items()}
    spell = lambda token: b"".join(byte_of.get(c, c.encode()) for c in token)
    return {number: token.encode() if number in special else
            spell(token.removesuffix(end)) + (b" " if token.endswith(end) else b"")
            for token, number in tokenizer.get_vocab().items()}


_made: dict[tuple, object] = {}


def _once(make: Callable, path: str):
    """What ``make`` returns for a vocabulary file, made once in each Python worker."""
    if (make, path) not in _made:
        _made[make, path] = make(path)
    return _made[make, path]


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the ``token_ids`` of every whole text.

    Null and empty texts have no ids.  Repeated rows are encoded each for itself, and an
    input column ``token_ids`` is replaced.  Texts of any length are encoded; only their
    ids grow with them.
    """
    path = vocabulary_path(vocabulary)

    def make():
        encoder = _once(StreamingEncoder, path)
        return lambda texts: [(list(chain.from_iterable(encoder.stream(text))),) for text in texts]

    return add_columns(docs, text_col, "token_ids array<int>", make, keep)


def decode_ids(encoded: DataFrame, ids_col: str = "token_ids", vocabulary: str | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the readable text of its ids, lower-cased as the vocabulary has it.

    A space follows every word, and bytes that form no character become U+FFFD.  Ids
    that the vocabulary lacks are left out; null ids give an empty text.
    """
    path = vocabulary_path(vocabulary)

    def make():
        def decode(ids):
            decoder = StreamingDecoder(_once(readable_spellings, path))
            return decoder.push(ids or []) + decoder.end()
        return lambda rows: [(decode(ids),) for ids in rows]

    return add_columns(encoded, ids_col, "decoded string", make, keep)


def round_trip_digests(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None,
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens, ids_sha256, decoded_sha256``, to compare texts with another encoder's.

    The digests are of the decimal ids, joined by spaces, and of the library's decoded
    text in UTF-8.  Ids are encoded, decoded and hashed block by block and never held whole.
    """
    path = vocabulary_path(vocabulary)

    def make():
        encoder, spellings = _once(StreamingEncoder, path), _once(library_spellings, path)
        decimal = {number: str(number) for number in spellings}

        def measure(text):
            count, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()
            decoder = StreamingDecoder(spellings, between=b" ")
            for ids in encoder.stream(text):
                if ids:
                    ids_digest.update(((" " if count else "") + " ".join(map(decimal.__getitem__, ids))).encode())
                    text_digest.update(decoder.push(ids).encode())
                    count += len(ids)
            text_digest.update(decoder.end().encode())
            return count, ids_digest.hexdigest(), text_digest.hexdigest()
        return lambda texts: [measure(text) for text in texts]

    return add_columns(docs, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", make, keep)


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
