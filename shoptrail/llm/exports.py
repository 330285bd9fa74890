"""Export datasets, read the files back, and return a manifest with one row of sizes and checksums per item.

The manifest is computed only from the stored bytes, so consumers can use it to verify the data they load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from shoptrail.llm.chat_trees import ChatTreePacker
from shoptrail.llm.token_files import TokenFiles
from shoptrail.llm.warc import WarcArchive
from shoptrail.sources.folders import Folder

# Readers decompress a whole row group of trees at once, which expands to several times its stored size.
_ROW_GROUP_BYTES = 4 << 20


def export_tokens(
    docs: DataFrame, folder: Folder, tokenizer: str | None = None, eos_token_id: int = 0
) -> DataFrame:
    """Write ``TokenFiles`` and return each document's ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its 32-bit ids."""
    files = TokenFiles(folder)
    files.write(docs, tokenizer, eos_token_id)
    return files.scan().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def export_pages(
    pages: DataFrame, folder: Folder, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write a ``WarcArchive`` and return each page's payload size and digest, and its record type, reference and id."""
    archive = WarcArchive(folder)
    archive.write(pages, min_revisit_bytes=min_revisit_bytes)
    return archive.scan().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def export_chat_trees(
    turns: DataFrame, folder: Folder, packer: ChatTreePacker = ChatTreePacker()
) -> DataFrame:
    """Write ``chat_trees.parquet`` and return the sizes and SHA-256 digests of each conversation's turns and loss text.

    For hashing, each turn is serialized as role, newline, text, newline.
    """
    path = (folder / "chat_trees.parquet").path
    trees = packer.pack(turns)
    trees.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    transcript_expr = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    return packer.unpack(
        folder.spark.read.schema(trees.schema).parquet(path)
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_expr}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
