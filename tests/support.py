"""Test helpers for building small datasets and comparing results."""

import io
import re
import zipfile
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from musterbook.definitions import build_sql_query
from musterbook.sources.schemas import TABLE_SCHEMAS

TEST_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}

DEFAULT_EXPORTED_AT = datetime(2025, 6, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_TRACKED_COLUMNS_TYPE = pa.struct(
    dict.fromkeys(("investment_level", "member_group", "member_status"), pa.string())
)


def write_rows(path, table_name, rows):
    schema = pa.schema(
        {
            name: _ARROW_TYPES.get(data_type, _TRACKED_COLUMNS_TYPE)
            for name, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data(folder, **tables):
    for table_name in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_export(columns, *rows, file_id=1, exported_at=DEFAULT_EXPORTED_AT):
    """Build the rows of one export file, numbered in input order."""
    file_metadata = {"file_id": file_id, "exported_at": exported_at}
    return [
        {**file_metadata, "row_no": row_no, **dict(zip(columns.split(), row))}
        for row_no, row in enumerate(rows, 1)
    ]


def make_roster_export(*members, columns="first_name member_group", **file_metadata):
    """Build a roster export with trailer rows. Each member is a row of ``columns``, or a name (group defaults to "Ski")."""
    rows = [
        (member, "Ski") if isinstance(member, str) else member for member in members
    ]
    return make_export(columns, *rows, *[("End of report",)] * 5, **file_metadata)


def rules(*entries):
    """Build rule rows from (kind, original, corrected[, member_traits]) tuples, numbered in input order."""
    columns = ("kind", "original", "corrected", "member_traits")
    return [
        {"rule_id": rule_id, **dict(zip(columns, entry))}
        for rule_id, entry in enumerate(entries, 1)
    ]


def make_upload(file_id, file_name, content, folder="north", day=1):
    content = content.encode() if isinstance(content, str) else content
    modified_at = datetime(2025, 3, day)
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name,
        "modified_at": modified_at,
        "file_bytes": content,
    }


def make_workbook(sheet_data, shared_strings=""):
    """Build an XLSX workbook with ``sheet_data`` XML in its first sheet, which is stored as sheet2.xml."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships_xml(*targets):
        entries = (
            f'<Relationship Id="{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in targets
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    sheets_xml = '<sheet name="Report" sheetId="7" r:id="b"/><sheet name="Scratch" sheetId="1" r:id="a"/>'
    parts = {
        "_rels/.rels": build_relationships_xml(
            ("w", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("s", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{sheet([["old"]])}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sheet(rows):
    """Serialize rows of strings as worksheet XML."""

    def build_cell_xml(text):
        return (
            f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' if text else "<c/>"
        )

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)


def query(data_dir, sql):
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.execute(sql).fetchall()


def run_reference_sql(data_dir, name, columns="*"):
    """Run the named reference SQL query and return its rows."""
    return query(data_dir, f"SELECT {columns} FROM ({build_sql_query(name)})")


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to 9 significant digits to ignore order-dependent error."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def get_explain_output(rows):
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue()


def get_shuffle_columns(plan):
    """Return the input columns of each shuffle in a formatted plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def count_shuffled_rows(rows):
    """Execute the DataFrame and return the number of records written by each shuffle in its plan."""

    def collect_shuffle_counts(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_shuffle_counts(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_shuffle_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node_type == "ShuffleExchangeExec"
            else []
        )
        children = map(node.children().apply, range(node.children().size()))
        return node_counts + [
            count for child in children for count in collect_shuffle_counts(child)
        ]

    rows.collect()
    return collect_shuffle_counts(rows._jdf.queryExecution().executedPlan())


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]
