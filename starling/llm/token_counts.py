"""Token counts by greedy longest match, without building the tokens.

Words are cut greedily into the longest pieces of a fixed vocabulary, as a
word-piece tokenizer does. All pieces lie in one trie. When no edge continues
the text, a failure link leads to the node where matching goes on, and a
number stored with the link says how many tokens were completed on the way.
One pass over a word so gives its token count, in time linear in its length.

A word that the vocabulary cannot cover counts as one token. NULL and empty
texts have no tokens.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.memo import Memo
from starling.llm.sentencepieces import SPACE, read_model

_NOWHERE = -1


class LongestMatchCounter:
    """``pieces`` that start a word begin with ``SPACE``."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        ends = set()
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.edges[node]:
                    self.edges[node][c] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][c]
            ends.add(node)
        self.link, self.popped = [_NOWHERE] * len(self.edges), [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.edges[parent].items():
                queue.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = 0, 1
                else:
                    at, count = self._fail(parent, c)
                    if at != _NOWHERE:
                        self.link[node], self.popped[node] = self.edges[at][c], count

    def _fail(self, node: int, c: str) -> tuple[int, int]:
        """Where ``c`` can be read after leaving ``node``, and the tokens completed."""
        count, node = self.popped[node], self.link[node]
        while node != _NOWHERE and c not in self.edges[node]:
            count, node = count + self.popped[node], self.link[node]
        return node, count

    def count(self, word: str) -> int:
        node = total = 0
        for c in SPACE + word:
            if c not in self.edges[node]:
                node, count = self._fail(node, c)
                if node == _NOWHERE:
                    return 1
                total += count
            node = self.edges[node][c]
        while node:
            total, node = total + self.popped[node], self.link[node]
            if node == _NOWHERE:
                return 1
        return total


def model_pieces(model: bytes) -> list[str]:
    lib = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [lib.id_to_piece(i) for i in range(len(lib)) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) of each row of ``docs``."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = LongestMatchCounter(model_pieces(model.value))
        counts = Memo(lambda word: counter.count(word.decode()))
        for batch in batches:
            words = [t.encode().split() if t else [] for t in batch.pop("text")]
            batch["n_words"] = [len(w) for w in words]
            batch["n_tokens"] = [sum(map(counts.__getitem__, w)) for w in words]
            yield batch

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_words long, n_tokens long"
    return source.mapInPandas(run, schema).withColumnRenamed("id", id_col)
