"""Encoding batches of text with a word-level BPE vocabulary, each distinct word
only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words a task remembers, or counts, at a time.
REMEMBERED = 400_000
# Texts are taken in portions of about so many bytes.
PORTION = 1 << 23

# Token ids of several words, one after the other, and how many each word has.
WordIds = tuple[np.ndarray, np.ndarray]


def portions(texts: pa.Array) -> list[pa.Array]:
    """``texts`` in slices of about ``PORTION`` bytes, NULL as empty text."""
    texts = texts.fill_null("")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(sizes // PORTION)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a or not len(texts)]


def split_pieces(texts: pa.Array) -> pa.ListArray:
    """Each text in pieces that the tokenizer encodes alike on their own.

    It never joins characters across white space, nor a letter with punctuation
    behind it (but for the apostrophe).  Letters are lower-cased first, as the tokenizer
    would, unless the text could hold the name of a special token or marks that
    combine differently with small letters.  Some pieces may be empty.
    """
    as_it_is = pc.match_substring_regex(texts, r"<\||[\x{300}-\x{36F}]")
    texts = pc.if_else(as_it_is, texts, pc.ascii_lower(texts))
    texts = pc.replace_substring_regex(texts, r"""([A-Za-zÀ-ÖØ-öø-ÿ])([!"#$%&()*+,./:;=?@\[\]^_`{}~-])""", r"\1 \2")
    return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")


class PieceEncoder:
    """Encodes pieces of text with the vocabulary of a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # How the vocabulary writes the small letters from U+00DF to U+00FF.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {chr(i): split(chr(i))[0][0] for i in range(0xDF, 0x100) if chr(i).isalpha()}
        # The merge rules alone, for words already written that way.
        self.merge = Tokenizer(self.tokenizer.model)
        self.merge.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab(True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, pieces: list[str]) -> WordIds:
        """Ids of all ``pieces``.  Plain words go straight to the merge rules."""
        plain = pc.match_substring_regex(pa.array(pieces, pa.string()), "^[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(zero_copy_only=False)
        order = np.argsort(~plain, kind="stable")
        n_plain = int(plain.sum())
        parts, counts = [np.empty(0, np.int32)], np.zeros(len(pieces), np.int64)
        for at in range(0, n_plain, 1000):
            words = " ".join([pieces[i] for i in order[at : min(at + 1000, n_plain)]]).lower()
            for letter, written in self.letters.items():
                words = words.replace(letter, written)
            ids = np.array(self.merge.encode_batch_fast([words], add_special_tokens=False)[0].ids, np.int32)
            counts[at : min(at + 1000, n_plain)] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
            parts.append(ids)
        for at in range(n_plain, len(pieces)):
            ids = self._encode_other(pieces[order[at]])
            counts[at] = len(ids)
            parts.append(np.array(ids, np.int32))
        place = np.empty(len(pieces), np.int64)
        place[order] = np.arange(len(pieces))
        return gather(np.concatenate(parts), counts, place), counts[place]

    def _encode_other(self, piece: str) -> list[int]:
        if any(name in piece for name in self.special):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))
        return [t.id for word, _ in words for t in self.tokenizer.model.tokenize(word)]


def gather(ids: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of ``words``, given by number, one after the other."""
    n = counts[words]
    ends = np.cumsum(n)
    begins = np.cumsum(counts) - counts
    return ids[np.repeat(begins[words] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]


class TextEncoder:
    """Encodes texts, remembering the ids of the pieces met so far."""

    def __init__(self, encode: Callable[[list[str]], WordIds]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` and where each text begins, with the end of the last."""
        if len(self.number) > REMEMBERED:
            self.forget()
        split = split_pieces(texts)
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        new = [p for p in pieces if p not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            ids, counts = self.encode(new)
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        numbers = np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))
        words = numbers[coded.indices.to_numpy()]
        before = np.concatenate([[0], np.cumsum(self.counts[words])])
        offsets = split.offsets.to_numpy()
        return gather(self.ids, self.counts, words), before[offsets - offsets[0]]
