"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them.

Running text repeats its words, so each distinct piece (a run of spaces or
line feeds with the characters after it) is encoded once and looked up
afterwards. No token crosses from a character into following white space, so
the pieces' ids joined are the text's ids. Texts with other white space, which
could join such a run, are encoded whole.

Plain byte-level vocabularies, and those that lower-case text and mark where
words end, are handed to ``tiktoken`` for the distinct pieces: the same merges
give the same ids several times faster.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable

import numpy as np

PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# How byte-level vocabularies split text before merging.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
OTHER_SPACE = re.compile(r"[^\S \n]")
# White space to Python but not to the library, and the mark of a word's end.
CONTROLS = re.compile(r"[\x00\x1c-\x1f]")
LOWER_CASED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself where
    printable in Latin-1, else the next free code point from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def byte_merger(spec: dict):
    """A ``tiktoken`` encoding of a vocabulary file's content and its tokens' lengths in bytes, or None
    if the file normalizes text, marks word ends or splits text in its own way."""
    import tiktoken

    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if spec["normalizer"] or model["end_of_word_suffix"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
        return None
    special = {t["content"] for t in spec["added_tokens"]}
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    ranks = {bytes(map(value.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={}), sizes


class WordMerger:
    """Ids of pieces without white space, for a vocabulary whose words end in a suffix.

    A zero byte stands for the suffix. It joins a word's last byte before all
    other merges, so that these start from the vocabulary's own symbols.
    """

    def __init__(self, spec: dict, normalize):
        import regex
        import tiktoken

        suffix, special = spec["model"]["end_of_word_suffix"], {t["content"] for t in spec["added_tokens"]}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        ids = {bytes(map(value.__getitem__, token.removesuffix(suffix))) + b"\0" * token.endswith(suffix): i
               for token, i in spec["model"]["vocab"].items() if token not in special}
        order = sorted(ids, key=lambda token: (len(token) != 2 or token[1] != 0, ids[token]))
        self.ids = np.array([ids[token] for token in order], "<u4")
        self.sizes = np.fromiter(map(len, order), np.int64, len(order))
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                        mergeable_ranks={token: rank for rank, token in enumerate(order)})
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.normalize = normalize

    @staticmethod
    def fits(spec: dict) -> bool:
        """Whether the file normalizes and splits as this class does, and numbers its tokens in the order of merging."""
        model, split = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (not model["end_of_word_suffix"] or (spec["normalizer"] or {}).get("normalizers") != LOWER_CASED
                or [s["type"] for s in split] != ["Split", "ByteLevel"] or not split[0]["invert"]):
            return False
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        return made == sorted(made)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` in a row, and where each piece ends among them."""
        text = " ".join(pieces)
        text = text.lower() if text.isascii() else self.normalize(text)
        marked = self.word.sub("\\g<0>\0", text).split(" ")
        tokens = self.merger.encode_to_numpy("".join(marked))
        lengths = np.fromiter((len(p.encode()) for p in marked), np.int64, len(marked))
        return self.ids[tokens], np.searchsorted(np.cumsum(self.sizes[tokens]), np.cumsum(lengths)) + 1


class TextEncoder:
    """``encode`` gives ids as bytes, four (unsigned, little-endian) per id.

    Special strings in a text become their special ids, as the library does by
    default. ``limit`` bounds the pieces remembered.
    """

    def __init__(self, path: str, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.mark_id, self.mark = max(special.items())
        self.special = re.compile("|".join(map(re.escape, special.values())))
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.words = WordMerger(spec, self.tokenizer.normalizer.normalize_str) if WordMerger.fits(spec) else None
        self.merger = None if self.words else byte_merger(spec)
        self.split, self.odd = (str.split, CONTROLS) if self.words else (PIECE.findall, OTHER_SPACE)
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode many pieces in one call, then cut the ids where pieces end."""
        if self.words:
            # Plain pieces apart: they need no slow normalizing.
            for some in ([p for p in pieces if p.isascii()], [p for p in pieces if not p.isascii()]):
                if some:
                    ids, ends = self.words(some)
                    self._cut(some, ids, ends * 4, 0)
            return
        if self.merger:
            # Pieces that begin with white space and end without need nothing between them.
            joined = [p for p in pieces if p[0] in " \n" and p[-1] not in " \n"]
            encoding, sizes = self.merger
            ids = encoding.encode_to_numpy("".join(joined)).astype("<u4") if joined else np.empty(0, "<u4")
            lengths = np.fromiter((len(p.encode()) for p in joined), np.int64, len(joined))
            ends = (np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(lengths)) + 1) * 4
            self._cut(joined, ids, ends, 0)
            pieces = [p for p in pieces if p[0] not in " \n" or p[-1] in " \n"]
        # The special token, which no piece holds, marks the ends of the others.
        ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        if pieces:
            self._cut(pieces, ids, np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4, 4)

    def _cut(self, pieces: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        raw, start = ids.tobytes(), 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self.known[piece] = raw[start:end]
            start = end + gap

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        texts = [t or "" for t in texts]
        whole = [bool(self.odd.search(t) or self.special.search(t)) for t in texts]
        split = [[] if w else self.split(t) for t, w in zip(texts, whole)]
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set().union(*split).difference(self.known)) if split else []
        for i in range(0, len(new), 20_000):
            self._learn(new[i:i + 20_000])
        find = self.known.__getitem__
        return [self._plain(t) if w else b"".join(map(find, pieces)) for t, w, pieces in zip(texts, whole, split)]


def in_slices(texts: list, size: int = 1 << 20):
    """Index ranges of ``texts`` with about ``size`` characters each, one text at least."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
