"""Token counts of texts by a finite-state transducer compiled from a subword vocabulary."""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Texts of more bytes are dealt over the cluster in chunks of so many characters.
LONG, CHUNK = 1 << 16, 1 << 14
#: Compiled states kept before compilation starts anew, which bounds a task's memory and changes no count.
MAX_STATES = 300_000
#: Words whose count is remembered, and the longest of them in characters; both bound memory alone.
MAX_WORDS, LONGEST_WORD = 300_000, 40
SPACE = "▁"
#: An entry of a state: the characters since a place where a token could begin, the last token before it, its count.
START = (("", "", 0),)


def load_vocabulary(path: str) -> dict[str, float]:
    """Pieces and merge scores of a sentencepiece BPE model, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in plain}


@dataclass
class ChunkMap:
    """What a stretch of text does to the transducer, whatever state it enters in.

    From the first pair of characters that no piece spans, the entering state
    no longer matters: ``head`` is the text before it, ``tokens`` and ``exit``
    are the count and the state after the rest.  ``exit`` is None if there is
    no such pair; then ``head`` is all of it.
    """

    head: str
    tokens: int
    exit: dict | None


class TokenTransducer:
    """Reads characters and emits changes of the number of tokens of the text read so far.

    The last token of every prefix's tokenization follows from the last tokens
    at the places where it could begin: it is the one piece that stays whole
    next to the piece before it.  A state holds these places as far as a piece
    can still reach back, so states are finite in number and transitions are
    deterministic.  A state's transitions are compiled when first taken.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.prefixes = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self.pairs = {piece[n - 1 : n + 1] for piece in scores for n in range(1, len(piece))}
        self.together: dict[tuple[str, str], bool] = {}
        spaced = any(b == SPACE != a for a, b in self.pairs)
        self.words = re.compile("(?s).+" if spaced else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[tuple, dict] = {}
        self.states: dict[int, tuple] = {}
        self.start = self._row(START)

    def _row(self, state: tuple) -> dict:
        """The transitions of a state: character to next state's transitions and emitted count."""
        row = self.rows.get(state)
        if row is None:
            row = self.rows[state] = {}
            self.states[id(row)] = state
        return row

    def merged(self, text: str) -> list[str]:
        """Tokens of a short string by the definition: merge the best-scored adjacent pair, leftmost first."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stays(self, before: str, token: str) -> bool:
        """Whether ``token`` stays one token, also next to ``before``."""
        key = (before, token)
        if key not in self.together:
            self.together[key] = self.merged(before + token) == ([before, token] if before else [token])
        return self.together[key]

    def compile(self, row: dict, char: str) -> tuple[dict, int]:
        """Adds the transition that ``char`` takes from a state."""
        if char not in self.scores:
            row[char] = (self.start, len(char.encode("utf-8", "replace")))
            return row[char]
        state = self.states[id(row)]
        grown = [(since + char, "" if not since and before[-1:] + char not in self.pairs else before, n) for since, before, n in state]
        token, emitted = next((t, n + 1) for t, before, n in grown if t in self.scores and self._stays(before, t))
        going = tuple((t, before, n - emitted) for t, before, n in grown if t in self.prefixes)
        row[char] = (self._row((*going, ("", token, 0))), emitted)
        return row[char]

    def run(self, row: dict, text: str) -> tuple[dict, int]:
        """State and token count after ``text``, read from the state of ``row``."""
        tokens = 0
        for char in text:
            step = row.get(char) or self.compile(row, char)
            row = step[0]
            tokens += step[1]
        return row, tokens

    def read(self, text: str) -> tuple[dict, int]:
        """State and token count after ``text``, read from the start.

        No piece spans the end of a word and the space after it, so every word
        is entered in the starting state and its count needs computing once.
        """
        *words, last = self.words.findall(text) or [""]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        tokens = 0
        for word in words:
            n = self.known.get(word)
            if n is None:
                n = self.run(self.start, word)[1]
                if len(word) <= LONGEST_WORD:
                    self.known[word] = n
            tokens += n
        row, n = self.run(self.start, last)
        return row, tokens + n

    def chunk_map(self, text: str) -> ChunkMap:
        at = next((i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.pairs), None)
        if at is None:
            return ChunkMap(text, 0, None)
        row, tokens = self.read(text[at:])
        return ChunkMap(text[:at], tokens, row)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring stretches; associative, so chunks may be combined in any grouping."""
        if left.exit is None:
            joined = self.chunk_map(left.head + right.head)
            left = joined if joined.exit is not None or right.exit is None else ChunkMap(joined.head, 0, None)
            if left.exit is None:
                return ChunkMap(left.head, right.tokens, right.exit)
            return ChunkMap(left.head, left.tokens + right.tokens, left.exit if right.exit is None else right.exit)
        row, tokens = self.run(left.exit, right.head)
        return ChunkMap(left.head, left.tokens + tokens + right.tokens, row if right.exit is None else right.exit)

    def export(self, chunk: ChunkMap) -> dict:
        """A chunk map that the transducer of another task can read."""
        return {"head": chunk.head, "tokens": chunk.tokens, "exit": None if chunk.exit is None else self.states[id(chunk.exit)]}

    def load(self, head: str, tokens: int, exit: list[dict] | None) -> ChunkMap:
        """The inverse of ``export``, as read from a row."""
        return ChunkMap(head, tokens, None if exit is None else self._row(tuple((e["since"], e["before"], e["n"]) for e in exit)))

    def trim(self) -> None:
        """Starts compilation anew if it has grown too large; chunk maps held by then are void."""
        if len(self.rows) > MAX_STATES:
            self._forget()

    def count(self, text: str | None) -> int:
        """Number of tokens of a whole text; 0 for null and empty ones."""
        self.trim()
        return self.read(SPACE + text.replace(" ", SPACE))[1] if text else 0


#: What a chunk map is between tasks.
_MAP = "struct<head: string, tokens: long, exit: array<struct<since: string, before: string, n: long>>>"
_MAP_TYPE = pa.struct(
    [("head", pa.string()), ("tokens", pa.int64()), ("exit", pa.list_(pa.struct([("since", pa.string()), ("before", pa.string()), ("n", pa.int64())])))]
)
#: The transducer last used by a Python worker, which later tasks with the same vocabulary go on with.
_compiled: dict[str, TokenTransducer] = {}


class Vocabulary:
    """A vocabulary that the driver reads once and tasks compile when they first need it."""

    def __init__(self, model_path: str | None = None):
        scores = load_vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        self.shared = SparkSession.active().sparkContext.broadcast(scores)
        self.key = hashlib.sha256(repr(sorted(scores.items())).encode()).hexdigest()

    def transducer(self) -> TokenTransducer:
        if self.key not in _compiled:
            _compiled.clear()
            _compiled[self.key] = TokenTransducer(self.shared.value)
        return _compiled[self.key]


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens (long) of a text, without any special token; 0 for null and empty texts.

    Strings of special tokens inside texts are ordinary text.  One task reads
    the whole text; ``count_tokens`` splits long ones.
    """

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        transducer = vocabulary.transducer()
        return pa.array([transducer.count(t) for t in texts.to_pylist()], pa.int64())

    return F.coalesce(count(text), F.lit(0))


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` of the text in UTF-8 and ``n_tokens`` of the BPE model.

    The path defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names and is read on the driver alone.  Tasks anywhere
    turn the chunks of a long text into maps of a few bytes, and an aggregation
    composes these in order.  Null texts count as empty, repeated rows keep
    their number, and an empty table gives no rows.
    """
    vocabulary = Vocabulary(model_path)

    @arrow_udf(_MAP)
    def chunk_map(chunks: pa.Array) -> pa.Array:
        transducer, maps = vocabulary.transducer(), []
        for chunk in chunks.to_pylist():
            transducer.trim()
            maps.append(transducer.export(transducer.chunk_map(chunk)))
        return pa.array(maps, _MAP_TYPE)

    @arrow_udf("long")
    def composed(texts: pa.Array) -> pa.Array:
        transducer, counts = vocabulary.transducer(), []
        for maps in texts.to_pylist():
            transducer.trim()
            whole = reduce(transducer.compose, (transducer.load(**m) for m in maps))
            counts.append(transducer.read(whole.head)[1] + whole.tokens)
        return pa.array(counts, pa.int64())

    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    short = docs.where(n_bytes <= LONG).select("doc_id", n_bytes.alias("n_bytes"), token_count(F.col("text"), vocabulary).alias("n_tokens"))
    marked = F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE)))
    chunks = F.regexp_extract_all(marked, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    text = ["doc_id", "text_key", "n_bytes"]
    maps = (
        docs.where(n_bytes > LONG)
        .select("doc_id", F.xxhash64("text").alias("text_key"), n_bytes.alias("n_bytes"), F.posexplode(chunks).alias("at", "chunk"))
        .repartition(*text, "at")
        .select(*text, "at", chunk_map("chunk").alias("map"))
    )
    whole = maps.groupBy(*text).agg(F.array_sort(F.collect_set(F.struct("at", "map"))).alias("maps"), F.count_if(F.col("at") == 0).alias("copies"))
    counted = whole.select("doc_id", "n_bytes", composed(F.col("maps.map")).alias("n_tokens"), "copies")
    return short.union(counted.select("doc_id", "n_bytes", "n_tokens", F.explode(F.sequence(F.lit(1), "copies"))).drop("col"))
