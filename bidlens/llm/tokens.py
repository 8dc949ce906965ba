"""Token counts of the most probable segmentation, with work shared along a trie.

A unigram vocabulary gives each piece a log probability.  The best score of a
word is found left to right: the best way to reach each prefix.  Words that begin
alike share those prefixes, so the words are kept in a trie whose nodes hold the
best score and token count up to there.  Adding a word only computes the nodes it
does not share; the count at its last node is the answer for every repeat.

A worker keeps one trie for all texts of its task, within a bound.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.workspace import spread

WORD_START = "▁"
TRIE_NODES = 400_000
# Longer words are counted without the trie, whose keys would grow with their square.
TRIE_WORD_CHARS = 40
LONG_WORD_BLOCK = 1 << 12
UNKNOWN_PENALTY = 10.0
ROOT = (0.0, 0, None)


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces and log probabilities of a SentencePiece model.

    A merge-based model ranks its pieces instead; the rank then stands for a
    probability by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if all(s == int(s) for s in scores.values()):
        ranked = sorted(scores, key=lambda p: (-scores[p], p))
        whole = sum(1 / (r + 2) for r in range(len(ranked)))
        return {piece: -log((r + 2) * whole) for r, piece in enumerate(ranked)}
    return scores


class TokenTrie(dict):
    """Token counts by word: ``trie[word]``.

    Nodes are keyed by the prefix they stand for and hold its best score, its
    token count and the node of the prefix one character shorter.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        # What pieces end with, so that a search backwards ends where no piece can begin; None is no piece itself.
        self.endings = {piece[i:]: None for piece in pieces for i in range(1, len(piece))} | pieces
        self.nodes: dict[str, tuple] = {"": ROOT}

    def __missing__(self, word: str) -> int:
        marked = WORD_START + word
        if len(marked) > TRIE_WORD_CHARS:
            return self._long(marked)
        if len(self.nodes) >= TRIE_NODES:
            self.clear()
            self.nodes = {"": ROOT}
        nodes, shared = self.nodes, len(marked)
        while marked[:shared] not in nodes:
            shared -= 1
        node = nodes[marked[:shared]]
        for end, node in enumerate(self._grown(marked, shared, node), shared + 1):
            nodes[marked[:end]] = node
        count = self[word] = node[1]
        return count

    def _grown(self, word: str, end: int, node: tuple) -> Iterator[tuple]:
        """The nodes of all prefixes of ``word`` longer than ``end``, whose node is ``node``; the fewer tokens among equals."""
        score_of = self.endings.get
        for end in range(end, len(word)):
            before, start = node, end
            piece = score_of(word[end], False)
            if piece is None or piece is False:
                # A character outside the vocabulary is spelled in bytes, a token each.
                size = len(word[end].encode("utf-8", "surrogatepass"))
                best, fewest = before[0] + self.unknown * size, before[1] + size
            else:
                best, fewest = before[0] + piece, before[1] + 1
            while start and piece is not False:
                before, start = before[2], start - 1
                piece = score_of(word[start : end + 1], False)
                if piece is not None and piece is not False:
                    score = before[0] + piece
                    if score > best or (score == best and before[1] < fewest):
                        best, fewest = score, before[1] + 1
            node = (best, fewest, node)
            yield node

    def _long(self, word: str) -> int:
        """The same count with a bounded number of nodes in memory."""
        node = ROOT
        for start in range(0, len(word), LONG_WORD_BLOCK):
            # Pieces that end later begin at one of the last few nodes; the others are let go.
            held, recent = min(start, self.longest), []
            for _ in range(held):
                recent.append(node[:2])
                node = node[2]
            node = (*node[:2], None)
            for reached in reversed(recent):
                node = (*reached, node)
            for node in self._grown(word[start - held : start + LONG_WORD_BLOCK], held, node):
                pass
        return node[1]


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of non-blank characters.  ``model_file`` defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names; it is read
    once, on the driver.  Null, empty and blank texts have no tokens; repeated
    rows are counted alike; other columns are ignored.
    """
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, not data

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = TokenTrie(shared.value)
        for texts in batches:
            words = [(text or "").split() for text in texts]
            yield pd.DataFrame({
                "n_words": pd.Series([len(w) for w in words], dtype="int64"),
                "n_tokens": pd.Series([sum(map(trie.__getitem__, w)) for w in words], dtype="int64"),
            })

    counted = spread(docs.select("doc_id", "text")).select("doc_id", counts("text").alias("counted"))
    return counted.select("doc_id", "counted.n_words", "counted.n_tokens")
