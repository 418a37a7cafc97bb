"""Deobfuscate leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

The observed text is modelled as plain text sent through a channel that may substitute homoglyphs for letters, insert
separators between letters or repeat them. The candidates for each observed character form a lattice, and the Viterbi
algorithm finds the most likely path under the channel costs and a character language model trained on the corpus.
Text with none of the three obfuscations has a single-path lattice, so only the obfuscated spans are decoded.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from shelfcast.llm.arrays import lengths_to_offsets, pack_binary, find_true_runs
from shelfcast.llm.words import is_digit, is_letter, lines, iter_text_chunks

# Common leetspeak substitutions (symbol or digit to letters), and the separators used between spaced-out letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " *-./_~"

# Separators that may also split a word into longer fragments, and the most separators allowed between spaced-out letters.
_INNER_SEPARATORS = "*-._"
_MAX_GAP = 3

# The soft hyphen and zero-width characters, which split a word for a filter but are invisible to a reader.
_INVISIBLE_CHARS_PATTERN = "[\u00ad\u200b-\u200d\u2060\ufeff]"

# Channel costs, in nats, for a substitution and for an inserted character or run of separators.
_SUBSTITUTION_COST = 1.0
_INSERTION_COST = 1.0

# Model vocabulary: 0 for a word boundary, 1 to 26 for a to z, then any other letter, a repeat of that letter,
# and any digit. Without a dedicated symbol, repeats in other alphabets would be scored as ordinary text.
_BREAK = 0
_OTHER_LETTER = 27
_REPEATED_LETTER = 28
_DIGIT = 29
_SYMBOL_BITS = 5
_NGRAM_ORDER = 4
_NUM_CONTEXTS = 1 << _SYMBOL_BITS * (_NGRAM_ORDER - 1)
_PRIOR_COUNT = 8
_LOWER_ORDER_WEIGHT = 0.05

_TEXT_CHUNK_BYTES = 1 << 19
_SPAN_CACHE_SIZE = 1 << 14


def train_character_model(documents: DataFrame) -> np.ndarray:
    """Train a character n-gram model on all of `text` and return its costs (negative log probabilities, in nats).

    Each symbol is conditioned on the previous three in its word. Each order is smoothed towards the next lower one,
    so an empty corpus gives uniform costs.
    """
    partial_counts = documents.select(make_valid_utf8("text")).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros([1 << _SYMBOL_BITS] * _NGRAM_ORDER)
    counts.flat[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    probabilities = 1 / (_DIGIT + 1)
    for num_summed_axes in reversed(range(_NGRAM_ORDER)):
        marginals = counts.sum(axis=tuple(range(num_summed_axes)))
        smoothed = (marginals + _PRIOR_COUNT * probabilities) / (
            marginals.sum(axis=-1, keepdims=True) + _PRIOR_COUNT
        )
        probabilities = smoothed + _LOWER_ORDER_WEIGHT * (probabilities - smoothed)
    return -np.log(probabilities).astype(np.float32).ravel()


class Decoder:
    """Viterbi decoder that deobfuscates text using the costs from ``train_character_model``."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._decode = lru_cache(_SPAN_CACHE_SIZE)(self.likeliest)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase ``texts``, which must have no nulls, and replace each obfuscated span with its best decoding."""
        data, offsets = lines(_normalize_texts(texts))
        (starts, ends), raw_bytes = _find_obfuscated_spans(data), data.tobytes()
        decoded_spans = [
            self._decode(raw_bytes[start:end].decode()).encode()
            for start, end in zip(starts, ends)
        ]
        plain_spans = [
            raw_bytes[start:end]
            for start, end in zip([0, *ends], [*starts, len(raw_bytes)])
        ]
        restored = b"".join(
            part for pair in zip(plain_spans, [*decoded_spans, b""]) for part in pair
        )

        offset_shifts = lengths_to_offsets(
            np.array([len(span) for span in decoded_spans], np.int64) - (ends - starts)
        )
        packed = pack_binary(
            np.frombuffer(restored, np.uint8),
            offsets + offset_shifts[np.searchsorted(starts, offsets)],
        )
        return pc.binary_slice(packed, 0, -1).view(pa.string())

    def likeliest(self, span: str) -> str:
        """Return the lowest-cost decoding of a span delimited by word boundaries."""
        # Maps each three-symbol context to the best path ending in it, as (cost, linked list of characters).
        paths: dict[int, tuple[float, tuple | None]] = {_BREAK: (0.0, None)}
        for candidates in _build_lattice(span):
            next_paths = {}
            for context, (cost, path) in paths.items():
                for output_char, symbol, channel_cost in candidates:
                    total_cost = cost + channel_cost
                    next_context = context
                    if symbol is not None and (symbol, context) != (_BREAK, _BREAK):
                        ngram = context << _SYMBOL_BITS | symbol
                        total_cost = total_cost + self._costs[ngram]
                        next_context = ngram % _NUM_CONTEXTS if symbol else _BREAK
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (total_cost, (output_char, path))
            paths = next_paths

        characters, path = [], paths[_BREAK][1]
        while path:
            output_char, path = path
            characters.append(output_char)
        return "".join(reversed(characters))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, _INVISIBLE_CHARS_PATTERN, "")
    )


def _build_lattice(span: str) -> Iterator[list[tuple[str, int | None, float]]]:
    """Yield the (output character, symbol or None, channel cost) candidates for each character and the span's end."""
    for previous, character in zip("\n" + span, span):
        symbol = (
            _REPEATED_LETTER
            if character == previous and not character.isascii()
            else _encode_symbol(character)
        )
        candidates = [(character, symbol, 0.0)]
        candidates += [
            (letter, _encode_symbol(letter), _SUBSTITUTION_COST)
            for letter in HOMOGLYPHS.get(character, "")
        ]
        if character in SEPARATORS or character == previous:
            candidates.append(
                ("", None, 0.0 if previous in SEPARATORS else _INSERTION_COST)
            )
        yield candidates
    yield [("", _BREAK, 0.0)]


def _encode_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return (
        _OTHER_LETTER
        if not character.isascii()
        else _DIGIT if character.isdigit() else _BREAK
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS << _SYMBOL_BITS, np.int64)
    byte_to_symbol = np.array(
        [_encode_symbol(chr(byte)) for byte in range(256)], np.uint8
    )
    for batch in batches:
        for _, texts in iter_text_chunks(batch[0], _TEXT_CHUNK_BYTES):
            data, _ = lines(_normalize_texts(texts))
            symbols = (byte_to_symbol.take(data) * (is_letter(data) | is_digit(data)))[
                ~_is_continuation_byte(data)
            ]
            symbols[1:][
                _equals_next(data) & (symbols[1:] == _OTHER_LETTER)
            ] = _REPEATED_LETTER
            ngrams = symbols.astype(np.int32)
            for _ in range(_NGRAM_ORDER - 1):
                ngrams[1:] = (
                    ngrams[:-1] * (symbols[:-1] != _BREAK)
                ) << _SYMBOL_BITS | symbols[1:]
            np.add.at(counts, ngrams, 1)
    # Skip n-gram 0: consecutive word boundaries carry no information.
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == ord(character) for character in characters])


def _equals_next(data: np.ndarray) -> np.ndarray:
    """Return whether each code point (not byte) except the last equals the next one."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points[:-1] == code_points[1:]


def _find_repeated_chars(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return byte masks for the starts of three identical characters and of three consecutive doubled characters."""
    is_double = np.pad(_equals_next(data), (0, 5))
    is_char_start = ~_is_continuation_byte(data)
    is_triple, is_three_doubles = np.zeros((2, len(data)), bool)
    is_triple[is_char_start] = is_double[:-4] & is_double[1:-3]
    is_three_doubles[is_char_start] = is_double[:-4] & is_double[2:-2] & is_double[4:]
    return is_triple, is_three_doubles


def _find_obfuscated_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the spans whose lattice has more than one path.

    A word is obfuscated if it contains the same letter three times in a row, three consecutive doubled letters or a
    homoglyph next to a letter. Trailing marks such as '!' and '$$$' count as punctuation. Words separated by a single
    inner separator form one span, as do three or more single characters with a few separators of any kind between them.
    """
    letter_mask = is_letter(data)
    homoglyph_mask = _is_one_of(data, "".join(HOMOGLYPHS))
    starts, ends = find_true_runs(letter_mask | homoglyph_mask | is_digit(data))
    if not len(starts):
        return starts, ends

    is_triple, is_three_doubles = _find_repeated_chars(data)
    is_suspicious = letter_mask & (is_triple | is_three_doubles)
    is_suspicious[:-1] |= homoglyph_mask[:-1] & letter_mask[1:]
    is_suspicious[1:] |= (homoglyph_mask & ~is_triple & (data != ord("!")))[
        1:
    ] & letter_mask[:-1]
    is_obfuscated = np.zeros(len(starts), bool)
    is_obfuscated[np.searchsorted(ends, np.flatnonzero(is_suspicious), "right")] = True

    lengths = ends - starts
    gaps = starts[1:] - ends[:-1]
    is_single_char = (
        (lengths == 1)
        | (data[starts + 1] == ord("!"))
        | ((lengths == 2) & (data[starts] >= 0xC3))
    )
    gap_bytes = data[ends[:-1] + np.minimum(np.arange(_MAX_GAP)[:, None], gaps - 1)]
    is_separator_gap = (gaps <= _MAX_GAP) & _is_one_of(gap_bytes, SEPARATORS).all(
        axis=0
    )
    is_spaced = np.pad(is_separator_gap & is_single_char[:-1] & is_single_char[1:], 1)
    is_joined = (gaps == 1) & _is_one_of(gap_bytes[0], _INNER_SEPARATORS)
    is_joined |= is_spaced[1:-1] & (is_spaced[:-2] | is_spaced[2:])

    first_words = np.flatnonzero(np.append(True, ~is_joined))
    last_words = np.append(first_words[1:], len(starts)) - 1
    needs_decoding = is_obfuscated[first_words] | (last_words > first_words)
    starts = starts[first_words[needs_decoding]]
    ends = ends[last_words[needs_decoding]]
    has_letter = np.logical_or.reduceat(
        letter_mask, np.column_stack([starts, ends]).ravel()
    )[::2]
    return starts[has_letter], ends[has_letter]
