"""Merkle trees of documents, built with Spark built-in functions only.

A text is a list of sections, a section is a list of paragraphs (lines), and a paragraph is a list of
sentences. Each node is the SHA-256 of its children, so equal roots imply equal texts and an edit
changes only its ancestor nodes. Section boundaries use content-defined chunking rather than a fixed
paragraph count, so an insertion leaves later subtrees unchanged. Very long sentences, such as text
without punctuation, are chunked into multiple leaves in the same way.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.frames import text_or_empty

# A sentence includes its closing punctuation and trailing whitespace, so splitting is lossless.
_SENTENCE_PATTERN = r"(?s)(?=.)[^.!?。]*+[.!?。]*+\s*+"
# A section ends at a blank line or at a paragraph whose hash sorts below this (one in four).
_SECTION_BOUNDARY_THRESHOLD = "4"
# Longer sentences are split into chunks averaging this many tokens (words or single characters).
_MAX_LEAF_CHARS, _UNITS_PER_LEAF = 400, 16
_TOKEN_PATTERN = r"(?s)\w{1,24}+\s*+|."


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text as ``struct<root, sections: array<struct<hash, paragraphs>>>``.

    Each paragraph has a ``hash``, a 0-based line ``number``, ``n_chars``, ``is_blank`` and the
    hashes of its ``leaves``. Null text is treated as empty and yields a single empty paragraph.
    Runs in time linear in the text length and does not depend on other rows or columns.
    """
    paragraphs = F.transform(F.split(text_or_empty(text), "\n"), _build_paragraph_node)
    return _let(
        _let(paragraphs, _build_sections),
        lambda sections: F.struct(
            _hash_node("text", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct node hashes; exactly 1 for equal texts."""

    def dice_coefficient(nodes: Column) -> Column:
        return (
            2.0
            * F.size(F.array_intersect(nodes[0], nodes[1]))
            / (F.size(nodes[0]) + F.size(nodes[1]))
        )

    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        _let(F.array(_node_hashes(tree), _node_hashes(other)), dice_coefficient)
    )


def fingerprint_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and ``tree`` for each row, including duplicates.

    Other columns are ignored. Empty input produces an empty result.
    """
    trees = docs.select(
        F.col(id_col).alias("doc_id"), build_merkle_tree(text_col).alias("tree")
    )
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs ``removed`` or ``added`` between two fingerprint tables.

    The result has ``doc_id``, ``change``, and the ``section``, ``paragraph`` number and ``n_chars``
    from the version containing the paragraph. Only changed sections of documents with different
    roots are expanded. Moved or duplicated paragraphs are not reported. If a document appears in
    only one table, all of its paragraphs are reported. Rows with the same id, including null, are
    compared as one document.
    """
    removed = _find_unmatched_paragraphs(after, before).withColumn(
        "change", F.lit("removed")
    )
    added = _find_unmatched_paragraphs(before, after).withColumn(
        "change", F.lit("added")
    )
    return removed.unionByName(added).select(
        "doc_id", "change", "section", "paragraph", "n_chars"
    )


def _find_unmatched_paragraphs(reference: DataFrame, trees: DataFrame) -> DataFrame:
    """Traverse ``trees`` top-down, anti-joining each level against the same document in ``reference``."""

    def drop_matched(
        nodes: DataFrame, hash_col: str, known_hashes: Column
    ) -> DataFrame:
        known = reference.select(
            F.col("doc_id").alias("known_id"),
            F.explode(known_hashes).alias("known_hash"),
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col("known_id")) & (
            F.col(hash_col) == F.col("known_hash")
        )
        return nodes.join(known, join_condition, "left_anti")

    roots = drop_matched(trees, "tree.root", F.array("tree.root"))
    sections = roots.select(
        "doc_id", F.posexplode("tree.sections").alias("section", "node")
    )
    sections = drop_matched(sections, "node.hash", F.col("tree.sections.hash"))
    paragraphs = sections.select(
        "doc_id", "section", F.explode("node.paragraphs").alias("node")
    )
    paragraphs = drop_matched(
        paragraphs, "node.hash", F.flatten("tree.sections.paragraphs")["hash"]
    )
    return paragraphs.select(
        "doc_id", "section", F.col("node.number").alias("paragraph"), "node.n_chars"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _hash_node(level: str, children: Column) -> Column:
    """Hash a node, prefixing its level for domain separation so text cannot collide with a hash list."""
    return F.sha2(F.concat_ws(":", F.lit(level), children), 256)


def _build_paragraph_node(line: Column, number: Column) -> Column:
    chunks = F.flatten(
        F.transform(
            F.regexp_extract_all(line, F.lit(_SENTENCE_PATTERN), 0), _split_into_leaves
        )
    )
    return _let(
        F.transform(chunks, lambda chunk: _hash_node("sentence", chunk)),
        lambda leaves: F.struct(
            _hash_node("paragraph", leaves).alias("hash"),
            number.alias("number"),
            F.length(line).alias("n_chars"),
            (~line.rlike(r"\S")).alias("is_blank"),
            leaves.alias("leaves"),
        ),
    )


def _split_into_leaves(sentence: Column) -> Column:
    """Split a long sentence at content-defined boundaries, or by size if none occur. Short ones stay whole."""

    def chunk_tokens(tokens: Column) -> Column:
        def is_chunk_end(i: Column) -> Column:
            bigram = F.concat_ws("", F.get(tokens, i - 1), tokens[i]).cast("binary")
            return (i == F.size(tokens) - 1) | (F.crc32(bigram) % _UNITS_PER_LEAF == 0)

        def split_span(previous_end: Column, end: Column) -> Column:
            text = F.array_join(_slice_between(tokens, previous_end, end), "")
            return F.regexp_extract_all(
                text, F.lit(f"(?s).{{1,{_MAX_LEAF_CHARS}}}+"), 0
            )

        return F.flatten(
            _map_boundary_pairs(
                F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), is_chunk_end),
                split_span,
            )
        )

    chunks = _let(
        F.regexp_extract_all(sentence, F.lit(_TOKEN_PATTERN), 0), chunk_tokens
    )
    return F.when(F.length(sentence) > _MAX_LEAF_CHARS, chunks).otherwise(
        F.array(sentence)
    )


def _slice_between(items: Column, previous_end: Column, end: Column) -> Column:
    """Return items in ``(previous_end, end]``, from 0 if the former is null. ``slice`` would copy the whole array."""
    return F.transform(
        F.sequence(F.coalesce(previous_end + 1, F.lit(0)), end), lambda i: items[i]
    )


def _map_boundary_pairs(
    boundaries: Column, func: Callable[[Column, Column], Column]
) -> Column:
    return _let(
        boundaries,
        lambda ends: F.transform(
            ends, lambda end, number: func(F.get(ends, number - 1), end)
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["number"] == F.size(paragraphs) - 1
        return (
            is_last
            | paragraph["is_blank"]
            | (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_section(previous_end: Column, end: Column) -> Column:
        return _let(
            _slice_between(paragraphs, previous_end, end),
            lambda nodes: F.struct(
                _hash_node("section", nodes["hash"]).alias("hash"),
                nodes.alias("paragraphs"),
            ),
        )

    return _map_boundary_pairs(
        F.filter(paragraphs, is_section_end)["number"], build_section
    )


def _node_hashes(tree: Column) -> Column:
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    internal_hashes = F.concat(
        F.array(tree["root"]), tree["sections"]["hash"], paragraphs["hash"]
    )
    return F.array_union(internal_hashes, F.flatten(paragraphs["leaves"]))
