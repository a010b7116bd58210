"""Byte-pair encoding of whole texts by tree concatenation, and decoding.

For vocabularies whose tokens never cross white space. Texts fall into runs that their
pre-tokenizer doesn't split. The ids of a short run come from the tokenizer's merges and are
remembered. A long run is halved, the halves are encoded on their own, and the text around
their join is encoded again in a growing window until its first and last ids agree with both
sides: since every two neighbours then also stand side by side in some valid encoding, the
ids are those of the whole run. Very long texts are spread over tasks as pieces and rejoined.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha1
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from replenish.llm.batches import Seen, keep_latest, text_slices
from replenish.llm.names import unused

#: Longest run that is encoded in one go.
LEAF = 2_048
#: Characters from which on a text is spread over several tasks.
LONG_TEXT = 2_000_000
#: Words and unsplit runs whose ids a worker remembers.
_MOST_WORDS, _MOST_RUNS = 500_000, 50_000
#: Bytes of text that are encoded at once.
_SLICE_BYTES = 1 << 20


_ASCII_RUN = re.compile(r"[a-z]+|[0-9]|[!-/:-`{-~]+")


def vocabulary(tokenizer: Tokenizer) -> list[str]:
    """The tokens in the order of their ids."""
    return [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]


class WordBpe:
    """A tokenizer with an end-of-word mark, from the contents of its JSON file."""

    def __init__(self, definition: str, leaf: int = LEAF):
        spec = json.loads(definition)
        self.whole = Tokenizer.from_str(definition)
        self.mark = spec["model"]["end_of_word_suffix"] or ""
        spec["model"]["end_of_word_suffix"] = None
        self.closing, self.open = self.whole.model, Tokenizer.from_str(json.dumps(spec)).model
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.tokens = vocabulary(self.whole)
        self.leaf = leaf
        #: Whether plain ASCII falls into runs of letters, single digits and runs of other signs, in lower case.
        self.simple = self.runs("aB12?!c_<") == ["ab", "1", "2", "?!", "c", "_<"]
        if self._by_runs(" a  b\n") != self._by_runs("a") + self._by_runs("b") or spec["decoder"]:
            raise ValueError("this vocabulary keeps white space or has a decoder of its own")
        self.forget()

    def forget(self) -> None:
        self.words, self.known = Seen(), {}
        self.ids, self.starts = array("i"), array("q", [0])

    def runs(self, text: str) -> list[str]:
        """What the pre-tokenizer makes of a text, in the model's alphabet."""
        return [run for run, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))]

    def run_ids(self, run: str, ends: bool = True) -> list[int]:
        """The ids of one run, or of a part of one that doesn't reach its end."""
        if len(run) <= self.leaf:
            return [token.id for token in (self.closing if ends else self.open).tokenize(run)]
        middle = len(run) // 2
        return self.join(self.run_ids(run[:middle], False), self.run_ids(run[middle:], ends), ends)

    def join(self, left: list[int], right: list[int], ends: bool = True) -> list[int]:
        """The ids of two neighbouring parts' text; ``ends`` if the second reaches the run's end."""
        reach = 4
        while True:
            before, after = left[-reach:], right[:reach]
            at_end = ends and len(after) == len(right)
            text = "".join(map(self.tokens.__getitem__, before + after))
            text = text.removesuffix(self.mark) if at_end and self.mark else text
            ids = [token.id for token in (self.closing if at_end else self.open).tokenize(text)]
            agrees = len(before) == len(left) or ids[0] == before[0]
            if agrees and (len(after) == len(right) or ids[-1] == after[-1]):
                return left[: len(left) - len(before)] + ids + right[len(after) :]
            reach *= 2

    def _by_runs(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.run_ids, self.runs(text))))

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. Words hold no ASCII white space."""
        found: list[list[int]] = [[]] * len(words)
        rest = []
        joined = "\n".join(words)
        special = any(token in joined for token in self.special)
        for place, word in enumerate(words):
            if special and any(token in word for token in self.special):
                found[place] = self._special_ids(word)
            elif self.simple and word.isascii() and word.isprintable() and "'" not in word:
                found[place] = list(chain.from_iterable(map(self._known_ids, _ASCII_RUN.findall(word.lower()))))
            elif word.split() == [word]:
                rest.append(place)
            else:  # other white space, which would shift the words in the row below
                found[place] = self._by_runs(word)
        row = self.whole.normalizer.normalize_str(" ".join(words[place] for place in rest))
        runs = self.whole.pre_tokenizer.pre_tokenize_str(row)
        at, end = 0, -1
        for place in rest:
            first, end = at, row.find(" ", end + 1)
            while at < len(runs) and (end < 0 or runs[at][1][0] < end):
                at += 1
            found[place] = list(chain.from_iterable(self._known_ids(run) for run, _ in runs[first:at]))
        return found

    def _known_ids(self, run: str) -> list[int]:
        if run not in self.known:
            if len(self.known) >= _MOST_RUNS:
                self.known.clear()
            self.known[run] = self.run_ids(run)
        return self.known[run]

    def _special_ids(self, text: str) -> list[int]:
        """The ids of a text that may name special tokens, which stand for themselves."""
        for token in self.special:
            if token in text:
                before, after = text.split(token, 1)
                return [*self._special_ids(before), self.whole.token_to_id(token), *self._special_ids(after)]
        return self._by_runs(text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.words) > _MOST_WORDS:
            self.forget()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        places, new = self.words.places(words.dictionary)
        for ids in self._word_ids(new):
            self.ids.extend(ids)
            self.starts.append(len(self.ids))
        at, starts = places[words.indices.to_numpy()], np.array(self.starts)
        first, sizes = starts[at], starts[at + 1] - starts[at]
        ends = np.cumsum(sizes)
        places = np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate([[0], ends])[_offsets(split).to_numpy()]
        return np.array(self.ids, np.int32)[places], np.diff(bounds)


def _encoder(definition: str, leaf: int = LEAF) -> WordBpe:
    return keep_latest(f"{leaf} {sha1(definition.encode()).hexdigest()}", lambda: WordBpe(definition, leaf))


def _once(function: Callable[..., object], returns: str) -> Callable[[Column], Column]:
    """A column function that Spark doesn't repeat for each use of its result."""
    return F.arrow_udf(function, returns).asNondeterministic()


def _lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(ids, pa.int32()))


def _encoded_slices(batches: Iterator[pa.Array], definition: str) -> Iterator[pa.Array]:
    """The ids of all texts, a slice at a time: those of a whole batch take more memory than its texts."""
    for texts in batches:
        encoder = _encoder(definition)
        for part in text_slices(texts, _SLICE_BYTES):
            yield _lists(*encoder.encode(part))


def token_ids(text: Column | str, definition: str) -> Column:
    """The ids of each whole text; none for a null or blank one."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encoded_slices(batches, definition)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return _once(encode, "array<int>")(text)


def token_ids_and_back(text: Column | str, definition: str) -> Column:
    """The ``ids`` of each whole text and the text that they stand for, ``back``.

    Encodes as ``token_ids`` and decodes as ``decoded``, but both in the same worker process."""
    by_id = vocabulary(Tokenizer.from_str(definition))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoded_slices(batches, definition):
            yield pa.StructArray.from_arrays([ids, _joined_tokens(ids, pa.array(by_id))], ["ids", "back"])

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return _once(encode, "struct<ids: array<int>, back: string>")(text)


def decoded(ids: Column | str, definition: str) -> Column:
    """The text that ids stand for: their tokens with a space between, special ones included."""
    by_id = vocabulary(Tokenizer.from_str(definition))  # tasks need no tokenizer beside the encoding ones

    def decode(lists: pa.Array) -> pa.Array:
        return _joined_tokens(lists, pa.array(by_id))

    decode.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string")(ids)


def _joined_tokens(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    texts = [pc.binary_join(pa.ListArray.from_arrays(_offsets(part), tokens.take(part.flatten())), " ") for part in _cut(lists)]
    return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def _cut(lists: pa.Array, rows: int = 500) -> list[pa.Array]:
    return [lists.slice(at, rows) for at in range(0, len(lists), rows)]


def _offsets(lists: pa.Array) -> pa.Array:
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def _cut_runs(runs: list[tuple[str, int | None]], leaf: int) -> Iterator[dict]:
    """Gather short runs into pieces; a special token and each part of a long run is a piece of its own."""
    gathered: list[str] = []
    size = 0
    for run, special in runs:
        short = special is None and len(run) <= leaf
        if gathered and (not short or size >= leaf):
            yield {"runs": gathered, "special": None, "ends": True}
            gathered, size = [], 0
        if short:
            gathered.append(run)
            size += len(run)
        elif special is not None:
            yield {"runs": [], "special": special, "ends": True}
        else:
            for at in range(0, len(run), leaf):
                yield {"runs": [run[at : at + leaf]], "special": None, "ends": at + leaf >= len(run)}
    yield {"runs": gathered, "special": None, "ends": True}


def _pieces(text: Column, definition: str, leaf: int) -> Column:
    """A long text as pieces of about ``leaf`` characters: runs, and whether the last one ends there."""

    def cut(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition, leaf)
        rows = [list(_cut_runs(_marked_runs(encoder, text or ""), leaf)) for text in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("runs", pa.list_(pa.string())), ("special", pa.int32()), ("ends", pa.bool_())])))

    cut.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "array<struct<runs: array<string>, special: int, ends: boolean>>")(text)


def _marked_runs(encoder: WordBpe, text: str) -> list[tuple[str, int | None]]:
    for token in encoder.special:
        if token in text:
            before, after = text.split(token, 1)
            return [*_marked_runs(encoder, before), ("", encoder.whole.token_to_id(token)), *_marked_runs(encoder, after)]
    return [(run, None) for run in encoder.runs(text)]


def _piece_ids(piece: Column, definition: str, leaf: int) -> Column:
    def encode(pieces: pa.Array) -> pa.Array:
        encoder, rows = _encoder(definition, leaf), []
        for piece in pieces.to_pylist():
            runs = piece["runs"]
            ids = [encoder.run_ids(run, piece["ends"]) for run in runs]
            rows.append([piece["special"]] if piece["special"] is not None else list(chain.from_iterable(ids)))
        return pa.array(rows, pa.list_(pa.int32()))

    encode.__annotations__ = {"pieces": pa.Array, "return": pa.Array}
    return _once(encode, "array<int>")(piece)


def _rejoined(parts: Column, definition: str, leaf: int) -> Column:
    """Join the pieces of each text; where a run was cut, by re-encoding around the join."""

    def join(texts: pa.Array) -> pa.Array:
        encoder, rows = _encoder(definition, leaf), []
        for parts in texts.to_pylist():
            ids: list[int] = []
            cut: list[tuple[list[int], bool]] = []
            for part in parts:
                cut.append((part["ids"], part["ends"]))
                if part["ends"]:
                    ids += _tree(encoder, cut)
                    cut = []
            rows.append(ids)
        return pa.array(rows, pa.list_(pa.int32()))

    join.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return _once(join, "array<int>")(parts)


def _tree(encoder: WordBpe, parts: list[tuple[list[int], bool]]) -> list[int]:
    """Join neighbours pairwise until one list is left."""
    while len(parts) > 1:
        pairs = [(encoder.join(a, b, ends), ends) for (a, _), (b, ends) in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0][0]


def encode_texts(
    docs: DataFrame, definition: str, text: str = "text", name: str = "token_ids", long_text: int = LONG_TEXT, leaf: int = 1 << 16, back: str | None = None
) -> DataFrame:
    """Add the ids of each whole text as ``name``, keeping all other columns.

    Texts of more than ``long_text`` characters are cut into pieces that tasks encode side by
    side. Null, empty and blank texts have no ids. Equal texts have equal ids. With ``back``,
    the text decoded from the ids is added under that name, which takes fewer worker processes
    than a later call of ``decoded``."""
    long = F.coalesce(F.length(text), F.lit(0)) > long_text
    direct = docs.where(~long)
    if back is None:
        direct = direct.withColumn(name, token_ids(F.col(text), definition))
    else:
        both = unused("_encoded", docs.columns)
        direct = direct.withColumn(both, token_ids_and_back(F.col(text), definition))
        direct = direct.withColumns({name: F.col(both)["ids"], back: F.col(both)["back"]}).drop(both)
    rows = docs.where(long).select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_doc"))
    pieces = rows.select("_row", "_doc", F.posexplode(_pieces(F.col(f"_doc.{text}"), definition, leaf)).alias("_at", "_piece"))
    pieces = pieces.withColumn("_doc", F.when(F.col("_at") == 0, F.col("_doc"))).repartition("_row", "_at")
    part = F.struct("_at", _piece_ids(F.col("_piece"), definition, leaf).alias("ids"), F.col("_piece.ends").alias("ends"))
    whole = pieces.select("_row", "_doc", part.alias("_part")).groupBy("_row").agg(
        F.first("_doc", ignorenulls=True).alias("_doc"), F.sort_array(F.collect_list("_part")).alias("_parts")
    )
    kept = [F.col("_doc")[column].alias(column) for column in docs.columns if column not in (name, back)]
    joined = whole.select(*kept, _rejoined(F.col("_parts"), definition, leaf).alias(name))
    return direct.unionByName(joined if back is None else joined.withColumn(back, decoded(name, definition)))
