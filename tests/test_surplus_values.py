"""Files with more values than columns stop the job, so that none vanish."""

import io
import zipfile

import pytest

from tillflow.sources import exports, workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


@pytest.mark.parametrize("line", ["1,2,3", "1"])
def test_csv_lines_of_another_length(spark, tmp_path, line):
    # Made-up files.
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    assert exports.read_csv_folder(spark, str(tmp_path)).count() == 1
    (tmp_path / "b.csv").write_text(f"a,b\n{line}\n")
    for read in (lambda df: df.collect(), lambda df: df.select("a").collect()):
        with pytest.raises(Exception, match="(?i)malformed"):
            read(exports.read_csv_folder(spark, str(tmp_path)))


def workbook(rows):
    """A made-up workbook with the given rows as XML."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="s" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                                 'relationships"><Relationship Id="x" Target="s.xml"/></Relationships>')
        z.writestr("xl/s.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_workbook_rows():
    guide = '<c t="inlineStr"><is><r><t>a</t></r><rPh><t>guide</t></rPh></is></c>'
    rows = f"<row><c><v>h</v></c></row><row>{guide}<c><v>2</v></c></row>"
    assert list(workbooks.sheet_rows(workbook(rows))) == [(2, ["a", "2", *[None] * 6])]
    with pytest.raises(ValueError, match="column 9 of 8"):
        list(workbooks.sheet_rows(workbook(f'<row r="1"/><row r="2">{"<c><v>1</v></c>" * 9}</row>')))
