"""Decode one zipped SPL label: the per-archive helper run inside Spark tasks.

A label archive is a ZIP that should hold one HL7 v3 Structured Product Label
XML file (namespace ``urn:hl7-org:v3``). The helper opens the archive in
memory, picks the last ``.xml`` member of the listing, parses it once and
pulls out everything the label jobs use: identifiers, the active-ingredient
set, the requested sections and every ``code/@code`` value.
"""

from __future__ import annotations

import io
import zipfile
import xml.etree.ElementTree as ET

NS = "{urn:hl7-org:v3}"

# LOINC section codes of the label sections the jobs read.
INDICATIONS = "34067-9"
USAGE = "34068-7"
CONTRAINDICATIONS = "34070-3"
DEFAULT_CODES = (INDICATIONS, USAGE, CONTRAINDICATIONS)


def open_archive(content: bytes) -> tuple[str, str | None, bytes | None]:
    """Return (status, member, raw xml bytes); status is ok, bad_archive or no_xml."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = archive.namelist()
    except Exception:
        return "bad_archive", None, None
    xml_names = [n for n in names if n.endswith(".xml")]
    if not xml_names:
        return "no_xml", None, None
    member = xml_names[-1]
    try:
        raw = archive.read(member)
    except Exception:
        return "bad_archive", member, None
    return "ok", member, raw


def _text_of(element) -> str:
    return "".join(element.itertext())


def _spaced_text(element) -> str:
    """Tags replaced by a space, white space collapsed, trimmed."""
    return " ".join(" ".join(element.itertext()).split())


#: Elements whose start and end tags separate pieces of a text.
PIECES = {NS + name for name in ("paragraph", "item", "td")}


def _pieces(element) -> list[str]:
    """The text between the tags of paragraphs, items and table cells, white space collapsed, empty pieces dropped."""
    parts = [[]]

    def walk(node):
        if node.tag in PIECES:
            parts.append([])
        parts[-1].append(node.text or "")
        for child in node:
            walk(child)
            parts[-1].append(child.tail or "")
        if node.tag in PIECES:
            parts.append([])

    walk(element)
    texts = (" ".join(" ".join(part).split()) for part in parts)
    return [text for text in texts if text]


def _section(root, code: str):
    for section in root.iter(NS + "section"):
        first_code = section.find(".//" + NS + "code")
        if first_code is not None and first_code.get("code") == code:
            return section, first_code
    return None, None


def _markup(element) -> str | None:
    """An element as markup, without what follows it; characters other than '&', '<' and '>' stand as themselves."""
    if element is None:
        return None
    tail, element.tail = element.tail, None
    markup = ET.tostring(element, "unicode")
    element.tail = tail
    return markup


def read_sections(content: bytes) -> list[dict]:
    """Every section of a label in document order, title and text as markup; none if the label is unreadable."""
    status, _, raw = open_archive(content)
    if status != "ok":
        return []
    try:
        raw.decode("utf-8")
        waiting = [(ET.fromstring(raw), 0)]
    except Exception:
        return []
    sections = []
    while waiting:
        element, depth = waiting.pop()
        if element.tag == NS + "section":
            depth += 1
            code = element.find(NS + "code")
            sections.append({"section_no": len(sections) + 1, "depth": depth,
                             "code": code.get("code") if code is not None else None,
                             "title": _markup(element.find(NS + "title")), "text": _markup(element.find(NS + "text"))})
        waiting.extend((child, depth) for child in reversed(element))
    return sections


def read_label(content: bytes, codes=DEFAULT_CODES, keep_xml: bool = False, keep_pieces: bool = False) -> dict:
    """Everything the label jobs need from one archive, as a plain dict."""
    status, member, raw = open_archive(content)
    row = {"status": status, "xml_member": member, "xml": None, "set_id": None,
           "version": None, "effective_date": None, "ingredients": None,
           "sections": None, "codes": None}
    if status != "ok":
        return row
    try:
        text = raw.decode("utf-8")
        root = ET.fromstring(raw)
    except Exception:
        row["status"] = "bad_xml"
        return row
    if keep_xml:
        row["xml"] = text

    set_id = root.find(NS + "setId")
    row["set_id"] = set_id.get("root") if set_id is not None else None
    version = root.find(NS + "versionNumber")
    try:
        number = int(version.get("value").strip()) if version is not None else None
    except (TypeError, ValueError, AttributeError):
        number = None
    # Numbers beyond a long cannot be versions.
    row["version"] = number if number is not None and abs(number) < 2**63 else None
    effective = root.find(NS + "effectiveTime")
    row["effective_date"] = effective.get("value") if effective is not None else None

    names = {_text_of(n).strip().upper()
             for n in root.iterfind(".//" + NS + "activeMoiety/" + NS + "name")}
    row["ingredients"] = sorted(names)

    sections = []
    for code in codes:
        section, code_el = _section(root, code)
        if section is None:
            sections.append({"code": code, "found": False, "section_id": None,
                             "code_system": None, "display_name": None, "title": None,
                             "text": None, "plain_text": None, "pieces": None})
            continue
        title = section.find(NS + "title")
        body = section.find(".//" + NS + "text")
        sections.append({
            "code": code, "found": True, "section_id": section.get("ID"),
            "code_system": code_el.get("codeSystem"), "display_name": code_el.get("displayName"),
            "title": _text_of(title) if title is not None else None,
            "text": _spaced_text(body) if body is not None else "",
            "plain_text": _text_of(body) if body is not None else "",
            "pieces": _pieces(body) if keep_pieces and body is not None else None,
        })
    row["sections"] = sections
    row["codes"] = [e.get("code") for e in root.iter(NS + "code") if e.get("code") is not None]
    return row
