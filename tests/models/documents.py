"""The document jobs, on Python dicts."""

import json
import re
from collections import Counter
from decimal import Decimal

from tests.support import read_distinct_sorted_rows

INVALID = object()


def parse_json(text):
    try:
        return json.loads(text, parse_constant=lambda name: int(name))
    except (TypeError, ValueError):
        return INVALID


def typed(value, *kinds):
    return value if type(value) in kinds else None


def _number(value):
    return None if typed(value, int, float) is None else float(value)


def _int32_or_none(value):
    return (
        value if typed(value, int) is not None and -(2**31) <= value < 2**31 else None
    )


def _load_documents(data_dir) -> dict[int, dict]:
    parsed = {
        row["doc_id"]: parse_json(row["doc"])
        for row in read_distinct_sorted_rows(data_dir, "person_docs")
    }
    return {doc_id: doc for doc_id, doc in parsed.items() if isinstance(doc, dict)}


def _name_and_age(doc):
    return typed(doc.get("name"), str), _number(doc.get("age"))


def load_person_documents(data_dir):
    documents = _load_documents(data_dir)
    for row in read_distinct_sorted_rows(data_dir, "person_docs"):
        if (doc := documents.get(row["doc_id"])) is None:
            yield row["doc_id"], "corrupt", None, None, None, None
            continue
        hobbies = typed(doc.get("hobbies"), list)
        if hobbies and any(
            hobby is not None and not isinstance(hobby, str) for hobby in hobbies
        ):
            hobbies = None
        values = (*_name_and_age(doc), typed(doc.get("phone"), str), hobbies)
        given = [doc.get(name) for name in ("name", "age", "phone", "hobbies")]
        yield row["doc_id"], (
            "mistyped" if values.count(None) > given.count(None) else "ok"
        ), *values


def find_documents(data_dir):
    matches = {}
    for doc_id, doc in _load_documents(data_dir).items():
        name, age = _name_and_age(doc)
        name, age, hobbies = (
            name or "",
            float("nan") if age is None else age,
            doc.get("hobbies"),
        )
        tests = {
            "eq": age == 20,
            "ne": age != 20,
            "in": age in (20, 21),
            "lt": age < 20,
            "lte": age <= 20,
            "and": age >= 20 and re.search("dong[0-9]", name),
            "or": age > 20 or "don" in name,
            "has": hobbies == "kites" or "kites" in (typed(hobbies, list) or []),
        }
        for filter_name in filter(tests.get, tests):
            matches.setdefault(filter_name, []).append(doc_id)
    return [
        (name, doc_id, len(ids), doc_id == ids[0])
        for name, ids in matches.items()
        for doc_id in ids
    ]


def page_documents(data_dir, skip=1, limit=2):
    people = [
        (doc_id, *_name_and_age(doc))
        for doc_id, doc in _load_documents(data_dir).items()
    ]
    people.sort(
        key=lambda person: (
            person[2] is None,
            -(person[2] or 0),
            person[1] is not None,
            person[1] or "",
        )
    )
    return [
        (doc_id, place, name, age, len(people))
        for place, (doc_id, name, age) in enumerate(people, 1)
    ][skip:][:limit]


def _rewrite_documents(data_dir, rewrite):
    documents = _load_documents(data_dir)
    chosen = next(
        (doc_id for doc_id, doc in documents.items() if doc.get("name") == "蔺槐渚"),
        None,
    )
    for doc_id, doc in documents.items():
        doc = rewrite(doc) if doc_id == chosen else doc
        yield doc_id, *_name_and_age(doc), ",".join(sorted(doc)), doc_id == chosen


def patch_first_document(data_dir):
    return _rewrite_documents(
        data_dir, lambda doc: doc | {"age": 30, "updated_at": "now"}
    )


def replace_first_document(data_dir):
    return _rewrite_documents(data_dir, lambda doc: {"age": 30})


def delete_documents(data_dir):
    deleted = {
        doc_id
        for doc_id, doc in _load_documents(data_dir).items()
        if (_number(doc.get("age")) or 0) > 20
    }
    return [
        row
        for row in read_distinct_sorted_rows(data_dir, "person_docs")
        if row["doc_id"] not in deleted
    ]


def _iter_teachers(data_dir):
    return (
        (doc_id, doc)
        for doc_id, doc in _load_documents(data_dir).items()
        if isinstance(doc.get("students"), list)
    )


def select_teacher_fields(data_dir):
    for doc_id, doc in _iter_teachers(data_dir):
        subjects = typed(doc.get("subject"), list)
        students = [
            (
                (typed(student.get("name"), str), _int32_or_none(student.get("age")))
                if isinstance(student, dict)
                else None
            )
            for student in doc["students"]
        ]
        yield doc_id, typed(doc.get("name"), str), subjects and [
            typed(subject, str) for subject in subjects
        ], students


def students_by_teacher(data_dir):
    for doc_id, doc in _iter_teachers(data_dir):
        for place, student in enumerate(doc["students"], 1):
            if isinstance(student, dict):
                texts = (
                    typed(value, str)
                    for value in (
                        doc.get("name"),
                        student.get("id"),
                        student.get("name"),
                    )
                )
                yield doc_id, place, *texts, typed(
                    student.get("sex"), bool
                ), _int32_or_none(student.get("age"))


def _visit(path, value):
    kinds = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    yield path, kinds.get(type(value), "null")
    for name, member in (typed(value, dict) or {}).items():
        yield from _visit(f"{path}.{name}", member)
    for element in typed(value, list) or []:
        yield from _visit(f"{path}[]", element)


def document_field_profile(data_dir):
    visits = [
        [found for item in doc.items() for found in _visit(*item)]
        for doc in _load_documents(data_dir).values()
    ]
    occurrences = Counter(found for visit in visits for found in visit)
    holders = Counter(found for visit in visits for found in set(visit))
    return [(*found, count, holders[found]) for found, count in occurrences.items()]


def export_order_json(data_dir):
    def text(value) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(f'"{name}":{text(member)}' for name, member in value.items())
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(text, value)) + "]"
        return (
            str(value)
            if isinstance(value, Decimal)
            else json.dumps(value, ensure_ascii=False, default=str)
        )

    customers = {
        row["id"]: row for row in read_distinct_sorted_rows(data_dir, "shop_customers")
    }
    lines = {}
    for line in read_distinct_sorted_rows(data_dir, "shop_order_items"):
        lines.setdefault(line.pop("order_id"), []).append(line)
    for order in read_distinct_sorted_rows(data_dir, "shop_orders"):
        key = order.pop("id")
        customer = customers.get(order.pop("customer_id"))
        yield key, text(
            {
                "order_id": key,
                **order,
                "customer": customer,
                "order_lines": lines.get(key, []),
            }
        )


def insert_documents(data_dir):
    rows = read_distinct_sorted_rows(data_dir, "person_docs")
    documents = _load_documents(data_dir)
    for row in rows:
        yield row["doc_id"], None, None, row["doc"], typed(
            documents.get(row["doc_id"], {}).get("name"), str
        )
    for number, row in enumerate(
        (row for row in rows if row["doc_id"] in documents), 1
    ):
        doc = documents[row["doc_id"]]
        added = {
            name: value
            for name, value in {"name": "bbb", "hobbies": []}.items()
            if name not in doc
        }
        members = ",".join(
            f'"{name}": {json.dumps(value)}' for name, value in added.items()
        )
        text = "{" + members + "," * bool(added and doc) + row["doc"].partition("{")[2]
        assert json.loads(text) == added | doc
        name = typed((added | doc)["name"], str)
        yield rows[-1]["doc_id"] + number, row["doc_id"], ",".join(
            sorted(added)
        ), text, name


def _walk_json_values(value, pointer="", field=()):
    yield pointer, field, value
    for key, member in (
        value.items()
        if isinstance(value, dict)
        else enumerate(typed(value, list) or ())
    ):
        step = str(key).replace("~", "~0").replace("/", "~1")
        yield from _walk_json_values(
            member, f"{pointer}/{step}", (*field, typed(key, str))
        )


def load_inferred_documents(data_dir):
    names = {
        dict: "struct",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "bigint",
        float: "double",
    }
    values = [
        (doc_id, *found)
        for doc_id, doc in _load_documents(data_dir).items()
        for found in _walk_json_values(doc)
    ]
    types = {}
    for _, _, field, value in (found for found in values if found[3] is not None):
        name = (
            "double"
            if typed(value, int) and not -(2**63) <= value < 2**63
            else names[type(value)]
        )
        both = {name, types.get(field, name)}
        types[field] = (
            name
            if len(both) == 1
            else "double" if both == {"bigint", "double"} else "mixed"
        )
    for doc_id, pointer, field, value in values:
        if typed(value, str, bool, int, float) is not None:
            lineage = [types[field[:depth]] for depth in range(len(field) + 1)]
            field_type = "mixed" if "mixed" in lineage else lineage[-1]
            yield doc_id, pointer, field_type, typed(value, str), _number(value), typed(
                value, bool
            )


def _json_path(field: tuple) -> str:
    def step(name: str) -> str:
        name = name.encode(errors="replace").decode()
        return (
            f".{name}"
            if re.fullmatch(r"\w+", name)
            else json.dumps([name], ensure_ascii=False)
        )

    return "$" + "".join("[*]" if name is None else step(name) for name in field)


def document_schema_history(data_dir):
    names = {
        dict: "struct",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "bigint",
        float: "double",
    }

    def kind(value) -> str:
        return (
            "double"
            if typed(value, int) and not -(2**63) <= value < 2**63
            else names.get(type(value), "null")
        )

    def merged(kinds: set[str]) -> str | None:
        known = kinds - {"null"} or kinds
        return (
            "double"
            if known == {"bigint", "double"}
            else "mixed" if len(known) > 1 else min(known, default=None)
        )

    found = {
        doc_id: [
            (_json_path(field), kind(value))
            for _, field, value in _walk_json_values(doc)
            if field
        ]
        for doc_id, doc in _load_documents(data_dir).items()
    }
    totals = Counter(pair for pairs in found.values() for pair in pairs)
    seen = {}
    for doc_id, pairs in found.items():
        for path in {path for path, _ in pairs}:
            before = seen.get(path, set())
            after = seen[path] = before | {
                name for other, name in pairs if other == path
            }
            if (old := merged(before)) != (new := merged(after)):
                change = (
                    "conflict"
                    if old and new == "mixed"
                    else {None: "added", "null": "typed"}.get(old, "widened")
                )
                yield path, doc_id, change, old, new, sum(
                    totals[path, name] for name in after - before
                )


MODELS = (
    document_schema_history,
    load_inferred_documents,
    insert_documents,
    export_order_json,
    load_person_documents,
    find_documents,
    page_documents,
    patch_first_document,
    replace_first_document,
    delete_documents,
    select_teacher_fields,
    students_by_teacher,
    document_field_profile,
)
