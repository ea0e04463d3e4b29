"""Incremental token counts that avoid re-encoding the whole text after an edit.

Each document stores a segment tree. Its leaves are short runs of pre-tokens, and every node holds
the character and token counts of its subtree. An edit locates the affected leaves by character
offset, re-encodes only those, and propagates the new counts up to the root.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.frames import text_or_empty, unpack_row, pack_row, with_struct_fields
from orderloom.llm.vocabulary import Vocabulary
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import running_totals
from orderloom.sources.scratch import materialize

_CHARS, _TOKENS = 0, 1
_EDIT_FIELDS = ("edit_no", "start", "length", "replacement")
_EDIT_RESULT = "text string, n_tokens long, token_tree array<int>, reencoded_chars long"
_WORDS_PER_LEAF = 32


class TokenTree:
    """Segment tree of character and token counts. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums.reshape(-1, 2)

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from rows of (characters, tokens), padded with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), np.int32))
        tree.replace(width, 2 * width - 1, leaves)
        return tree

    @property
    def n_tokens(self) -> int:
        return self.sums.item(1, _TOKENS)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the leaf at or nearest to a character position, with its start and end offsets."""
        position = max(min(position, self.sums.item(1, _CHARS) - 1), 0)
        node, begin = 1, 0
        while 2 * node < len(self.sums):
            node *= 2
            if position >= begin + (left_chars := self.sums.item(node, _CHARS)):
                node, begin = node + 1, begin + left_chars
        return node, begin, begin + self.sums.item(node, _CHARS)

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace the leaves from ``first`` to ``last``, inclusive, with ``leaves``.

        Only their ancestors are recomputed. If the new leaves do not fit, the tree is rebuilt from
        the stored counts.
        """
        sums = self.sums
        if len(leaves) > last - first + 1:
            spliced = np.concatenate(
                [sums[len(sums) // 2 : first], leaves, sums[last + 1 :]]
            )
            self.sums = self.over(spliced[spliced[:, _CHARS] > 0]).sums
            return
        sums[first : last + 1] = 0
        sums[first : first + len(leaves)] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = sums[2 * first : 2 * last + 2]
            sums[first : last + 1] = children[::2] + children[1::2]


def index_tokens(
    docs: DataFrame, vocabulary: Vocabulary, words_per_leaf: int = _WORDS_PER_LEAF
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` that :func:`apply_edits` needs, without a shuffle.

    A null or empty text has 0 tokens. Smaller leaves make edits cheaper and trees larger.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        trees = [
            TokenTree.over(leaves)
            for leaves in _build_leaves(texts, vocabulary, words_per_leaf)
        ]
        return pa.StructArray.from_arrays(
            _tree_columns(trees), ["n_tokens", "token_tree"]
        )

    build_udf = arrow_udf(build_trees, "n_tokens long, token_tree array<int>")
    return with_struct_fields(docs, build_udf(text_or_empty()))


def apply_edits(
    index: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    words_per_leaf: int = _WORDS_PER_LEAF,
    edits_per_pass: int = 20_000,
) -> DataFrame:
    """Apply ``edits`` to the output of :func:`index_tokens` and add ``reencoded_chars``.

    An edit replaces ``length`` characters at the zero-based ``start`` with ``replacement``, in
    every row with its ``doc_id``. A document's edits are applied sequentially by ``edit_no``, nulls
    first, with ties broken by the remaining fields. Spans are clipped to the text. A null length is
    treated as 0 and a null replacement as empty. Edits with a null start or an unknown document are
    ignored, and unedited rows keep their text, even if it is null.

    A task holds at most ``edits_per_pass`` edits per document; the rest run in additional passes.
    """
    pending = materialize(
        edits.dropna(subset=["doc_id", "start"]).select(
            col("doc_id").cast(index.schema["doc_id"].dataType),
            "edit_no",
            "start",
            greatest("length", lit(0)).alias("length"),
            text_or_empty("replacement").alias("replacement"),
        )
    )
    max_edits = pending.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    index = index.withColumn("reencoded_chars", lit(0))
    if max_edits <= edits_per_pass:
        return _apply_edit_batch(index, pending, vocabulary, words_per_leaf)
    numbered = materialize(
        running_totals(pending, ["doc_id"], _EDIT_FIELDS, {"turn": lit(1)})
    )
    for offset in range(0, max_edits, edits_per_pass):
        batch = numbered.filter(
            col("turn").between(offset + 1, offset + edits_per_pass)
        )
        index = materialize(_apply_edit_batch(index, batch, vocabulary, words_per_leaf))
    return index


def _apply_edit_batch(
    index: DataFrame, edits: DataFrame, vocabulary: Vocabulary, words_per_leaf: int
) -> DataFrame:
    def edit_trees(
        stored_texts: pa.Array, stored_trees: pa.Array, queues: pa.Array
    ) -> pa.Array:
        texts = stored_texts.to_pylist()
        reencoded_chars = [0] * len(stored_texts)
        trees = [
            TokenTree(sums.copy()) for sums in arrays.from_lists(stored_trees).rows()
        ]
        pending = {row: queue for row, queue in enumerate(queues.to_pylist()) if queue}
        # Take the next edit of every document so that the regions can be encoded in one batch.
        while pending:
            regions, leaf_ranges = [], []
            for row, queue in pending.items():
                edit, text = queue.pop(), texts[row] or ""
                start = max(edit["start"], 0)
                stop = max(edit["start"] + edit["length"], 0)
                # One character of context on each side keeps the region's outer boundaries stable.
                first, begin, _ = trees[row].leaf_at(start - 1)
                last, _, end = trees[row].leaf_at(stop)
                regions.append(text[begin:start] + edit["replacement"] + text[stop:end])
                leaf_ranges.append((row, first, last))
                texts[row] = text[:begin] + regions[-1] + text[end:]
                reencoded_chars[row] += len(regions[-1])
            # Leaves may grow to twice their size, so that small insertions fit in place.
            new_leaves = _build_leaves(
                pa.array(regions, pa.string()), vocabulary, 2 * words_per_leaf
            )
            for (row, first, last), leaves in zip(leaf_ranges, new_leaves):
                trees[row].replace(first, last, leaves)
            pending = {row: queue for row, queue in pending.items() if queue}
        columns = [
            pa.array(texts, pa.string()),
            *_tree_columns(trees),
            pa.array(reencoded_chars),
        ]
        names = ["text", "n_tokens", "token_tree", "reencoded_chars"]
        return pa.StructArray.from_arrays(columns, names)

    edits_desc = sort_array(collect_list(struct(*_EDIT_FIELDS)), asc=False)
    queues = edits.groupBy("doc_id").agg(edits_desc.alias("queue"))
    joined = lookup(index.select(pack_row(), "doc_id"), queues, "doc_id")
    edit_udf = arrow_udf(edit_trees, _EDIT_RESULT)
    return unpack_row(
        with_struct_fields(
            joined, edit_udf(make_valid_utf8("row.text"), "row.token_tree", "queue")
        ),
        text=col("text"),
        n_tokens=col("n_tokens"),
        token_tree=col("token_tree"),
        reencoded_chars=col("row.reencoded_chars") + col("reencoded_chars"),
    )


def _build_leaves(
    texts: pa.Array, vocabulary: Vocabulary, words_per_leaf: int
) -> list[np.ndarray]:
    """Return each text's (characters, tokens) per leaf. Every leaf starts at a stable boundary."""
    leaves = []
    for chunk in arrays.chunks(texts, 2**22):
        words, chars, has_stable_start = vocabulary.split(chunk)
        sizes = np.column_stack(
            [chars.values, vocabulary.encode_words(words).value_lengths()]
        )
        splits = np.flatnonzero(has_stable_start)
        by_text = RaggedArray(splits, np.searchsorted(splits, chars.bounds))
        starts = splits[
            (np.arange(len(splits)) - by_text.bounds[by_text.owners]) % words_per_leaf
            == 0
        ]
        sums = np.add.reduceat(sizes, starts)
        leaves += RaggedArray(sums, np.searchsorted(starts, chars.bounds)).rows()
    return leaves


def _tree_columns(trees: list[TokenTree]) -> list[pa.Array]:
    return [
        pa.array([tree.n_tokens for tree in trees], pa.int64()),
        pa.array([tree.sums.ravel() for tree in trees], pa.list_(pa.int32())),
    ]
