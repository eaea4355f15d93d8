"""Migrate an archive written by another tool."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logsilt.jobs.ingest import ingest
from logsilt.jobs.maintenance import records_to_messages
from logsilt.jobs.spec import ArchiveSpec
from logsilt.session import cached, for_each_row, spread, union_all
from logsilt.sinks.archive import Archive
from logsilt.sinks.file_format import FileFormat
from logsilt.sinks.raw_formats import SequenceFiles, TextFiles
from logsilt.sources.files import CORRUPT_RECORD_NO
from logsilt.storage import Folder

SEQUENCE_EXTENSIONS = {".seq": SequenceFiles(report_damage=True)}
TEXT_EXTENSIONS = {
    ".log": TextFiles(report_damage=True),
    ".gz": TextFiles(report_damage=True),
    ".rs": TextFiles(delimiter=b"\x1e", report_damage=True),
}


def unpack_files(contents: DataFrame, store: Folder) -> None:
    """Write each row's ``content`` to its ``path`` in ``store``."""

    def write_file(path: str, content: bytes) -> None:
        with store.create(path) as stream:
            stream.write(content)

    for_each_row(spread(contents.select("path", "content")), write_file)


def read_by_extension(
    files: DataFrame, store: Folder, formats: Mapping[str, FileFormat]
) -> DataFrame:
    """Read records from ``files`` using the format mapped to each extension. Other extensions are skipped."""
    return union_all(
        reader.read(files.where(col("extension") == ext), store)
        for ext, reader in formats.items()
    )


def migrate(archive: Archive, records: DataFrame, spec: ArchiveSpec) -> None:
    """Re-ingest records from legacy files. Corrupt files are skipped entirely and recorded in ``set_aside``."""
    is_corrupt = col("record_no") == CORRUPT_RECORD_NO
    with cached(records):
        archive.ledger().commit(set_aside=records.where(is_corrupt))
        ingest(archive, records_to_messages(records.where(~is_corrupt)), spec)
