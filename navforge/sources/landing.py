"""Read landed CSV files as numbered lines and parse them into typed records.

Files are read as text because Spark's CSV reader silently repairs broken quoting, detects an invalid cell only
when its column is selected, and does not report line numbers.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from navforge.functions import casts
from navforge.functions.columns import with_pushdown_barrier
from navforge.operators.ranking import SEQUENCE, SLICE, number_slices
from navforge.sources.files import qualified_uri
from navforge.sources.schemas import RECORD_SCHEMAS
from navforge.sources.scratch import materialize

# Matches one RFC 4180 cell. Possessive quantifiers prevent a stack overflow on very long cells.
CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
CSV_SUFFIX_PATTERN = r"\.(?:csv|txt)(?:\.(?:bz2|deflate|gz))?$"
PROVENANCE_COLUMNS = ("source_filename", "line_no", "line_text")


class MalformedRecordError(ValueError):
    """Raised when a strict load encounters a record that cannot be parsed."""


class UnassignedFileError(ValueError):
    """Raised when a strict load encounters a file that is not assigned to any extract."""


@dataclass(frozen=True)
class ParsedRecords:
    """The parsed records of one extract. ``parsed`` holds all of them; ``problem`` is null for well-formed ones."""

    source_name: str
    parsed: DataFrame

    @property
    def well_formed(self) -> DataFrame:
        """The well-formed records, with typed columns and their source filename."""
        return self.parsed.filter(F.col("problem").isNull()).select(
            *RECORD_SCHEMAS[self.source_name].names, "source_filename"
        )

    @property
    def malformed(self) -> DataFrame:
        """The malformed records, as raw lines with their parse error."""
        return self.parsed.filter(F.col("problem").isNotNull()).select(
            *PROVENANCE_COLUMNS, "problem"
        )

    def require_well_formed(self) -> None:
        """Raise ``MalformedRecordError`` if any record is malformed."""
        malformed_row = self.malformed.first()
        if malformed_row is not None:
            raise MalformedRecordError(
                f"{malformed_row.source_filename}, line {malformed_row.line_no}: {malformed_row.problem}"
            )


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder of delivered files. ``source_filename`` is a file's path relative to this folder.

    An extract with an entry in ``locations`` is assigned that file or subfolder, regardless of file names. Any other
    extract is assigned the plain or compressed CSV files in whose path it is the last extract name to appear, ignoring
    case. As usual in Spark, files whose names begin with a dot or an underscore are skipped.
    """

    spark: SparkSession
    path: str
    locations: Mapping[str, str | None] = field(default_factory=dict)

    def files(self) -> DataFrame:
        """List all files, including empty ones, with their ``source_name``, which is null for unassigned files."""
        uris = self.spark.createDataFrame(
            [(uri,) for uri in self._text().inputFiles()], "uri string"
        )
        return uris.select(self._relative(F.col("uri"))).withColumn(
            "source_name", self._source_name()
        )

    def require_assigned(self) -> None:
        """Raise ``UnassignedFileError`` if any file is not assigned to an extract."""
        unassigned_file = self.files().filter(F.col("source_name").isNull()).first()
        if unassigned_file is not None:
            raise UnassignedFileError(
                f"{unassigned_file.source_filename} belongs to no extract"
            )

    def lines(self) -> DataFrame:
        """Return the numbered lines of all assigned files. Large uncompressed files are read in parallel splits."""
        assigned_lines = (
            self._text()
            .select(
                self._relative(F.col("_metadata.file_path")),
                "value",
                "_metadata.file_block_start",
            )
            .filter(self._source_name().isNotNull())
            .toDF("source_filename", "line_text", SLICE)
            .withColumn(SEQUENCE, F.monotonically_increasing_id())
        )
        return number_slices(materialize(assigned_lines), ["source_filename"]).select(
            "source_filename",
            F.col("position").alias("line_no"),
            self._source_name().alias("source_name"),
            "line_text",
        )

    def _text(self) -> DataFrame:
        return self.spark.read.text(self.path, recursiveFileLookup=True)

    def _relative(self, uri: Column) -> Column:
        # Spark returns file:///a in file listings but file:/a in row metadata.
        uri = F.regexp_replace(uri, r"^(\w+):///", "$1:/")
        encoded_path = F.substr(
            uri, F.lit(len(qualified_uri(self.spark, self.path).rstrip("/")) + 2)
        )
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
            "source_filename"
        )

    def _source_name(self) -> Column:
        path = F.col("source_filename")
        configured_locations = {
            name: location.strip("/")
            for name, location in self.locations.items()
            if location
        }
        location_matches = [
            F.when((path == location) | path.startswith(f"{location}/"), name)
            for name, location in sorted(
                configured_locations.items(), key=lambda entry: -len(entry[1])
            )
        ]
        inferred_name = F.regexp_extract(
            F.lower(path), f".*({'|'.join(RECORD_SCHEMAS)}).*{CSV_SUFFIX_PATTERN}", 1
        )
        return F.coalesce(
            *location_matches,
            F.when(~inferred_name.isin("", *configured_locations), inferred_name),
        )


def split_records(lines: DataFrame, source_name: str) -> DataFrame:
    """Split an extract's lines into string columns by position, setting ``problem`` for bad quoting or cell counts.

    Each file's header line and blank lines are skipped. Empty cells become null; other values are left unchanged.
    """
    column_names = RECORD_SCHEMAS[source_name].names
    line, cells = F.col("line_text"), F.col("_cells")
    parse_error = F.when(cells.isNull(), "broken quoting").when(
        F.size(cells) != len(column_names), "wrong number of cells"
    )
    string_columns = [
        _unquote(F.get(cells, index)).alias(name)
        for index, name in enumerate(column_names)
    ]
    return (
        lines.filter(
            (F.col("source_name") == source_name)
            & (F.col("line_no") != 1)
            & (F.trim(line) != "")
        )
        .select(
            *PROVENANCE_COLUMNS,
            with_pushdown_barrier(_split_csv_line(line).alias("_cells")),
        )
        .select(*PROVENANCE_COLUMNS, *string_columns, parse_error.alias("problem"))
    )


def parse_records(lines: DataFrame, source_name: str) -> ParsedRecords:
    """Parse an extract's records from a batch or stream of lines, casting them to the declared schema."""
    schema = RECORD_SCHEMAS[source_name]
    parsed_values = {
        column.name: casts.parse_strict(column.name, column.dataType)
        for column in schema
    }
    cast_errors = [
        F.when(
            F.col(column.name).isNotNull() & parsed_values[column.name].isNull(),
            f"unreadable {column.name}",
        )
        for column in schema
        if column.dataType != StringType()
    ]
    typed_columns = [value.alias(name) for name, value in parsed_values.items()]
    parse_error = F.coalesce("problem", *cast_errors).alias("problem")
    return ParsedRecords(
        source_name,
        split_records(lines, source_name).select(
            *PROVENANCE_COLUMNS, with_pushdown_barrier(*typed_columns, parse_error)
        ),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a line into cells, keeping their quotes. Return null if the quoting is invalid."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A(?:{CELL_PATTERN})(?:,(?:{CELL_PATTERN}))*+\z"),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({CELL_PATTERN}),"), 1
        ),
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(cell.startswith('"'), unquoted).otherwise(cell), F.lit(""))
