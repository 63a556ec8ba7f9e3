import io
import zipfile
from datetime import datetime

from tillflow.sources import exports, workbooks

# Made-up export content for the test: a quoted comma, doubled quotes, an NA
# field and non-ASCII text.
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
BODY = '1,A1,"Mug, ""big""",2,12/1/2010 8:26,1.5,NA,Français\r\n2,B2, padded ,x,,2,17,\r\n'


def _files(spark, items):
    rows = [(path, datetime(2026, 1, 1), len(content), bytearray(content)) for path, content in items]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_same_rows_from_every_encoding(spark):
    text = HEADER + BODY
    ascii_text = text.replace("ç", "c")
    files = _files(spark, [("u.csv", text.encode("utf-8")),
                           ("bom.csv", "\ufeff".encode("utf-8") + text.encode("utf-8")),
                           ("g.csv", ascii_text.encode("gbk")),
                           ("l.csv", text.encode("latin-1") + b"\xff")])
    recs = exports.read_mixed_encoding_exports(files).collect()
    by_file = {}
    for r in recs:
        by_file.setdefault(r["source_path"], []).append(r)
    assert {p: rs[0]["encoding"] for p, rs in by_file.items()} == {
        "u.csv": "utf-8", "bom.csv": "utf-8", "g.csv": "utf-8", "l.csv": "latin-1"}
    first = by_file["u.csv"][0]
    assert first["Description"] == 'Mug, "big"' and first["CustomerID"] is None
    assert first["Country"] == "Français"
    second = by_file["u.csv"][1]
    assert second["Description"] == " padded " and second["InvoiceDate"] is None


def test_gbk_detected_when_not_utf8(spark):
    text = HEADER + "1,A,笔记本,1,1/1/2010 0:00,1,1,上海\r\n"
    recs = exports.read_mixed_encoding_exports(_files(spark, [("g.csv", text.encode("gbk"))])).collect()
    assert recs[0]["encoding"] == "gbk" and recs[0]["Country"] == "上海"


def test_typed_csv_reader_skips_other_encodings(spark):
    files = _files(spark, [("u.csv", (HEADER + BODY).encode("utf-8")),
                           ("l.csv", (HEADER + BODY).encode("latin-1") + b"\xff")])
    rows = exports.read_csv_exports(files).orderBy("line_no").collect()
    assert [r["source_path"] for r in rows] == ["u.csv", "u.csv"]
    assert rows[0]["Quantity"] == 2 and rows[1]["Quantity"] is None and rows[1]["CustomerID"] == 17


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks_first_sheet_shared_inline_and_gaps(spark):
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>Lamp</t></is></c>'
            '<c r="E2"><v>40513.354167</v></c></row>'
            '<row r="3"></row>'
            '<row r="4"><c r="B4"><v>12</v></c></row>')
    files = _files(spark, [("a.xlsx", _xlsx(rows, ["InvoiceNo", "536365"])),
                           ("b.xlsx", _xlsx('<row r="2"><c r="A2" t="s"><v>1</v></c></row>', ["h", "9"]))])
    got = workbooks.read_workbooks(files).orderBy("source_path", "row_no").collect()
    assert [(r["source_path"], r["row_no"]) for r in got] == [("a.xlsx", 2), ("a.xlsx", 4), ("b.xlsx", 2)]
    assert got[0]["InvoiceNo"] == "536365" and got[0]["Description"] == "Lamp"
    assert got[0]["InvoiceDate"] == "40513.354167" and got[0]["StockCode"] is None
    assert got[1]["StockCode"] == "12"


def test_csv_round_trip(spark, tmp_path):
    # Made-up text with commas, quotes, tabs, padding and non-ASCII characters.
    rows = [("1", 'a, "b"\tc ', datetime(2011, 1, 2, 3, 4, 5), 1.5, None),
            ("2", " é上 ", datetime(2011, 1, 2, 3, 4, 5, 250000), None, ""),
            ("3", None, None, 2.0, "x")]
    df = spark.createDataFrame(rows, "a string, b string, t timestamp_ntz, p double, e string")
    path = str(tmp_path / "out_cleaned")
    exports.write_csv(df, path)
    back = exports.read_csv(spark, path, "a string, b string, t timestamp_ntz, p double, e string")
    assert sorted(back.collect(), key=lambda r: r["a"]) == sorted(df.collect(), key=lambda r: r["a"])
