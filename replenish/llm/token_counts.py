"""Token counts of whole texts, without keeping any ids.

A tokenizer's work on a batch of texts is cut into blocks of about equal size in bytes. Short
texts share a block and long ones span several, cut only where no token can cross: before a
blank between two visible ASCII characters and, where the vocabulary keeps letters and other
signs apart, between these. What lies between two such places repeats often, so the library
encodes each distinct piece once, in batches, and only the lengths are remembered.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from hashlib import sha1

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.llm.batches import Seen, keep_latest, text_slices
from replenish.llm.shingles import text_buffer

#: Bytes of text whose pieces are looked up at once.
BLOCK_BYTES = 2 << 20
#: Pieces whose lengths a worker remembers, and bytes of new ones that are encoded in one call.
_MOST_PIECES, _CALL_BYTES = 1_000_000, 256 << 10


class PieceCounter:
    """Counts tokens with a vocabulary file's own library: ``json`` or ``model`` contents."""

    def __init__(self, definition: bytes):
        if definition.lstrip()[:1] == b"{":
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
            from tokenizers import Tokenizer

            whole = Tokenizer.from_str(definition.decode())
            whole.no_truncation()
            whole.no_padding()
            if any(token.lstrip or token.rstrip for token in whole.get_added_tokens_decoder().values()):
                raise ValueError("this vocabulary has special tokens that take up the blanks beside them")
            self.encode: Callable = lambda texts: whole.encode_batch_fast(texts, add_special_tokens=False)
            self.blanks, self.drops_blank = b" \t\n\v\f\r", False
            special = "".join(token.content for token in whole.get_added_tokens_decoder().values())
            signs = "".join(sign for sign in string.punctuation if sign not in special + "'")
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=definition)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.blanks, self.drops_blank = b" ", True  # it puts the blank before each text itself
            signs = ""
        self.is_blank, self.is_sign, self.is_letter = (
            np.isin(np.arange(256), np.frombuffer(own, np.uint8)) for own in (self.blanks, signs.encode(), string.ascii_letters.encode())
        )
        self.forget()

    def forget(self) -> None:
        self.pieces, self.lengths = Seen(), np.empty(0, np.int64)

    def encoded_lengths(self, texts: list[str]) -> np.ndarray:
        """The lengths of all texts, encoded in calls of about equal size."""
        sizes = np.cumsum([len(text) for text in texts]) // _CALL_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        calls = (self.encode(texts[first:last]) for first, last in zip(cuts, cuts[1:]) if last > first)
        return np.fromiter((len(ids) for call in calls for ids in call), np.int64, len(texts))

    def piece_lengths(self, pieces: pa.Array) -> np.ndarray:
        if len(self.pieces) > _MOST_PIECES:
            self.forget()
        found = pieces.dictionary_encode()
        places, new = self.pieces.places(found.dictionary)
        self.lengths = np.concatenate([self.lengths, self.encoded_lengths(new)])
        return self.lengths[places][found.indices.to_numpy()]

    def safe_places(self, data: np.ndarray) -> np.ndarray:
        """Whether no token can cross from the byte before into this one."""
        safe = np.zeros(len(data), bool)
        visible, sign, letter = (data > 32) & (data < 127), self.is_sign[data], self.is_letter[data]
        safe[1:-1] = self.is_blank[data[1:-1]] & visible[:-2] & visible[2:]
        safe[1:] |= (sign[:-1] & letter[1:]) | (letter[:-1] & sign[1:])
        return safe

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; none for a null one."""
        data, offsets = text_buffer(texts)
        starts = offsets[:-1]
        first = np.zeros(len(data), bool)
        first[starts] = True
        cuts = np.flatnonzero(self.safe_places(data) | first)
        ends = np.append(cuts[1:], len(data)).astype(np.int64)
        first = first[cuts]
        ends[np.append(first[1:], True)] -= 1  # the line break that parts the texts
        counts = np.zeros(len(cuts), np.int64)
        blocks = [0, *(np.flatnonzero(np.diff(cuts // BLOCK_BYTES)) + 1).tolist(), len(cuts)]
        for low, high in zip(blocks, blocks[1:]) if len(cuts) else ():
            skipped = ~first[low:high] if self.drops_blank else 0
            counts[low:high] = self.piece_lengths(_strings(data, cuts[low:high] + skipped, ends[low:high]))
        return np.add.reduceat(counts, np.flatnonzero(first)) if len(starts) else counts


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The pieces of a buffer between these places, of which the gaps are left out."""
    kept = np.zeros(ends[-1] - starts[0] + 1, np.int8)
    np.add.at(kept, starts - starts[0], 1)
    np.add.at(kept, ends - starts[0], -1)
    body = data[starts[0] : ends[-1]][np.cumsum(kept[:-1], dtype=np.int8) > 0]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(body.tobytes()))


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """The contents of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_count(text: Column | str, definition: bytes) -> Column:
    """The number of tokens of each whole text, as the vocabulary's library gives them without
    tokens added at the ends; 0 for a null or empty text.

    ``definition`` is the contents of a ``tokenizers`` JSON file whose pre-tokenizer keeps words
    apart, or of a ``sentencepiece`` model."""
    name = f"lengths {sha1(definition).hexdigest()}"

    def count(texts: pa.Array) -> pa.Array:
        counter = keep_latest(name, lambda: PieceCounter(definition))
        parts = [counter.count(part) for part in text_slices(texts, 4 * BLOCK_BYTES)]
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]), pa.int64())

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "bigint").asNondeterministic()(text)
