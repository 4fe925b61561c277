"""Byte-pair encoding and decoding by forced boundaries.

Some pairs of bytes occur inside no token of the vocabulary, so no merge ever
crosses them. Texts are cut between a character that isn't white space and a
space wherever that pair is such a one. The splitting pattern of byte-level BPE
also always ends a piece there, so the fragments can be encoded independently
and their ids concatenated. Work on a very long text thus stays in small pieces,
and a fragment that several texts of a batch share is encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level BPE splits a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Length from which a fragment ends at the next certain cut.
FRAGMENT_CHARS = 256
#: Runs of white space of this length and more are one piece, found without the splitting pattern, which fails on very long ones.
RUN_CHARS = 1000
_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % RUN_CHARS)
#: Characters of text in one batch of results.
BATCH_CHARS = 4_000_000


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write a printable Latin-1 byte as itself and the others as characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class FragmentCodec:
    """Encodes and decodes with the byte-level BPE tokenizer that ``definition`` (JSON) describes."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        alphabet = _byte_alphabet()
        spec = json.loads(definition)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in added}
        merged = [ranks[bytes(alphabet[c] for part in pair for c in part)]
                  for pair in (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])]
        if merged != sorted(merged) or any(" " in content for content in added):
            raise ValueError("ids must follow the order of merges, and added tokens must be free of spaces")
        splitter = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get(
                "use_regex", True):
            raise ValueError("texts must be split as byte-level BPE does, without a normaliser or an added space")
        self._encoding = Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
        self._one_piece = Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._added = tuple(added)
        self._cut = re.compile(self._certain_cut(ranks))

    @staticmethod
    def _certain_cut(tokens: Iterable[bytes]) -> str:
        """A pattern for characters before a space with which they are a pair that is in no token.

        White space isn't among them, as the splitting pattern looks beyond runs of it.
        """
        barred = set()
        for token in tokens:
            for i in range(1, len(token)):
                if token[i] == 0x20 and (left := token[:i].decode("utf-8", "replace")[-1]) != " ":
                    barred.add("\x80-\U0010ffff" if left == "\ufffd" else re.escape(left))
        return rf"[^\s{''.join(sorted(barred))}](?= )"

    def fragments(self, text: str) -> list[str]:
        """Parts of ``text`` that can be encoded independently; joined, they are the text."""
        found, start = [], 0
        while len(text) - start > FRAGMENT_CHARS and (cut := self._cut.search(text, start + FRAGMENT_CHARS)):
            found.append(text[start:cut.end()])
            start = cut.end()
        return [*found, text[start:]]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text; an added token's string in a text becomes that token."""
        split = [self.fragments(t) for t in texts]
        ids = {f: self._fragment_ids(f) for f in set(chain.from_iterable(split))}
        parts = [ids[f] for fragments in split for f in fragments]
        ends = np.cumsum([0, *(sum(len(ids[f]) for f in fragments) for fragments in split)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))

    def _fragment_ids(self, fragment: str) -> np.ndarray:
        ids, at = [], 0
        for run in _RUN.finditer(fragment):
            # The last character begins the next piece, unless the text or an added token ends the run.
            end = run.end() - (run.end() < len(fragment) and not fragment.startswith(self._added, run.end()))
            ids += self._ordinary_ids(fragment[at:run.start()]), self._one_piece.encode_ordinary(fragment[run.start():end])
            at = end
        return np.concatenate([*ids, self._ordinary_ids(fragment[at:])]).astype(np.int32)

    def _ordinary_ids(self, fragment: str) -> list[int]:
        if any(content in fragment for content in self._added):
            return self._encoding.encode(fragment, allowed_special="all")
        return self._encoding.encode_ordinary(fragment)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        return self._encoding.decode(ids, errors="replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> FragmentCodec:
    """The worker's codec for ``definition``; later tasks of the same worker reuse it."""
    return FragmentCodec(definition)


def read_definition(path: str) -> str:
    """The tokenizer's JSON file as text, which goes to the executors with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _slices(batch: pa.RecordBatch, lengths: list[int]) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` of about BATCH_CHARS, so that long texts don't add up in memory."""
    start = held = 0
    for i, n in enumerate(lengths):
        if held and held + n > BATCH_CHARS:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, text: str) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    coder = codec(definition)
    for whole in batches:
        column = whole.schema.get_field_index(text)
        lengths = [len(x) if x else 0 for x in whole.column(column).to_pylist()]
        for batch in _slices(whole, lengths):
            yield batch, coder.encode([x or "" for x in batch.column(column).to_pylist()])


def encode(docs: DataFrame, definition: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``to``, the token ids of the whole ``text``; none for a null or empty text.

    A column of that name is replaced. Equal texts get equal ids.
    """
    docs = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encoded(batches, definition, text):
            yield _with_column(batch, to, ids)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(to, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, definition: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``to``, the text of its token ``ids``; empty for null or no ids.

    A column of that name is replaced.
    """
    encoded = encoded.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition)
        for whole in batches:
            column = whole.schema.get_field_index(ids)
            lengths = [len(x) * 3 if x.is_valid else 0 for x in whole.column(column)]
            for batch in _slices(whole, lengths):
                texts = [coder.decode(x or ()) for x in batch.column(column).to_pylist()]
                yield _with_column(batch, to, pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(to, T.StringType())]))


def count_tokens(docs: DataFrame, definition: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the column ``to``, the number of tokens of the whole ``text``; 0 for a null or empty text.

    A column of that name is replaced. The ids stay in the task.
    """
    docs = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encoded(batches, definition, text):
            yield _with_column(batch, to, ids.value_lengths().cast(pa.int64()))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(to, T.LongType())]))
