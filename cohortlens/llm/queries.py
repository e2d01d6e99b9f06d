"""Queries that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.archiving import archive_inventory, archive_pages
from cohortlens.llm.chat import rotate_perspectives
from cohortlens.llm.decontamination import find_leaks
from cohortlens.llm.licenses import scan_licenses
from cohortlens.llm.line_dedup import drop_boilerplate_lines
from cohortlens.llm.minhash import MinHasher
from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.packing import pack_documents, explode_sequence_pieces
from cohortlens.llm.quality import evaluate_quality
from cohortlens.llm.style_tree import extract_main_text
from cohortlens.llm.tables import read_corpus_table
from cohortlens.llm.toxicity import score_toxicity, train_toxicity_model
from cohortlens.storage import create_unique_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(base_dir, TOKENIZER_FILE)


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referring
"""


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read the files back and return one record per page."""
    output_dir = archive_dir or create_unique_dir(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), output_dir)
    id_columns = {name: F.col(name).cast("long") for name in ("page_id", "refers_to")}
    return archive_inventory(spark, output_dir).withColumns(id_columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the position and edit distance of each match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive category and the matching sentences."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def pieces_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position, token ids and checksum."""
    pieces = explode_sequence_pieces(
        pack_documents(docs, get_tokenizer_path(tokenizer_dir), END_OF_DOCUMENT)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum instead of its token ids."""
    return pieces_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, robust distance within its language and source, and ``kept`` flag."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


TEXTS_WITHOUT_BOILERPLATE_SQL = """
    WITH split AS (
        SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS total
        FROM documents
    ), lines AS (
        SELECT doc_id, source, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
    ), judged AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare,
               count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS pages,
               source IS NOT NULL AND bare <> '' AND pages >= 3 AND pages / total > 0.02 AS dropped
        FROM lines
    ), rebuilt AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
               count(*) FILTER (dropped) AS n_lines_dropped
        FROM judged GROUP BY doc_id
    )
    SELECT doc_id, source, rebuilt.text, coalesce(n_lines_dropped, 0) AS n_lines_dropped
    FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using ``source`` as a proxy for the host."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_boilerplate_lines(docs, "source").select(
        "doc_id", "source", "text", "n_lines_dropped"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans of that participant's turns."""
    examples = rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return examples.select(
        "conv_id", "part.*", "perspective", "text", "loss_mask", "loss_spans"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% word bigram similarity threshold."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHasher(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the document ids held out, then score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity_model(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
