"""Exact deduplication with chunk manifests, using only built-in DataFrame functions.

Texts are split into content-defined chunks. Each distinct chunk is shuffled once and compared with
the other chunks that share its digest, which turns digests into collision-free chunk ids. Each
document is then represented by its manifest (the ``recipe`` column), an ordered list of chunk ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.llm.columns import let, collapse_whitespace, text_or_empty, repeat_row
from linkfield.llm.groups import mark_first_in_group
from linkfield.operators.skew import skew_aware_join
from linkfield.storage.scratch import save

CHUNK_BYTES = 2048
# Candidate chunk boundaries: after sentence-ending punctuation, or after 256 characters without any.
ATOM_PATTERN = r"(?s)[^.!?]{0,255}.|\A\z"
# Bytes of text that count as one row towards the broadcast threshold.
BYTES_PER_ROW = 16


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` per document.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null
    is treated as empty. Exactly one row per group is kept, one with the lowest doc_id, even if that
    row is itself duplicated. A row with a null doc_id is kept only if every doc_id in its group is null.
    """
    manifests = save(build_chunk_manifests(docs, chunk_bytes, digest_bits)).table
    return mark_first_in_group(manifests, "recipe").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def build_chunk_manifests(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and the chunk manifest (``recipe``) for each document.

    Within one call, manifests are equal if and only if the normalised texts are. A chunk id consists
    of a ``digest`` and a ``variant`` index that distinguishes chunks with the same digest. Lowering
    ``digest_bits`` causes more collisions but does not affect correctness.
    """
    normalised = docs.select(
        "doc_id", collapse_whitespace(text_or_empty()).alias("text")
    )
    chunked = normalised.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        content_defined_chunks(F.col("text"), chunk_bytes).alias("chunks"),
    )
    # posexplode_outer stops Catalyst from inferring a non-empty filter, which would chunk each text twice.
    chunks = chunked.select(
        "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("position", "chunk")
    )
    chunks = chunks.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - digest_bits)
    )
    entries = F.sort_array(
        F.collect_set(
            F.struct("position", F.struct("digest", "variant").alias("identifier"))
        )
    )
    manifests = _with_collision_variants(chunks).groupBy("doc_id", "text_sha256")
    manifests = manifests.agg(
        entries["identifier"].alias("recipe"),
        F.expr("count_if(position = 0) AS repeats"),
    )
    return manifests.withColumn("repeats", repeat_row("repeats")).drop("repeats")


def content_defined_chunks(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Split a text into chunks averaging ``chunk_bytes``. An empty text yields one empty chunk.

    Whether a chunk ends after an atom (an ``ATOM_PATTERN`` match) depends only on that atom, so an
    edit does not move chunk boundaries outside the edited sentence.
    """

    def build_chunks(atoms: Column) -> Column:
        def get_chunk_end(atom: Column, i: Column) -> Column:
            is_boundary = F.pmod(F.xxhash64(atom), F.lit(chunk_bytes)) < F.octet_length(
                atom
            )
            return F.when(is_boundary | (i + 1 == F.size(atoms)), i + 1)

        def concat_atoms(ends: Column) -> Column:
            starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.array_join(
                    F.slice(atoms, start + 1, end - start), ""
                ),
            )

        return let(F.array_compact(F.transform(atoms, get_chunk_end)), concat_atoms)

    return let(F.regexp_extract_all(text, F.lit(ATOM_PATTERN), 0), build_chunks)


def _with_collision_variants(chunks: DataFrame) -> DataFrame:
    """Add ``variant`` to resolve digest collisions. Only colliding chunks are stored, so the lookup table is tiny."""
    chunks_by_digest = chunks.groupBy("digest").agg(
        F.sort_array(F.collect_set("chunk")).alias("variants")
    )
    variants = chunks_by_digest.select(
        "digest", F.posexplode("variants").alias("variant", "chunk")
    )
    collisions = save(
        variants.filter("variant > 0"), bytes=F.expr("nvl(sum(octet_length(chunk)), 0)")
    )
    effective_rows = collisions.rows + collisions.totals["bytes"] // BYTES_PER_ROW
    return skew_aware_join(
        chunks, collisions.table, ["digest", "chunk"], effective_rows, how="left"
    ).fillna(0, ["variant"])
