"""Strict JSON parsing with no limit on nesting depth or number length."""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a string literal, a bracket or brace, or a run of any other characters.
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}]|[^][{}"]+', re.DOTALL)
_MAX_INTEGER_LENGTH = len(str(-(2**63)))


def normalize_json_object(json_col: Column, field_names: Sequence[str]) -> Column:
    """Extract the given fields of a JSON object as flat JSON that any parser can read.

    Returns null if the input is not a valid JSON object. For duplicate keys, the last value
    is kept. Arrays, objects, floats and integers longer than 20 characters are replaced with
    ``true``. The helpers are closures so that they are serialized with the UDF and run on
    executors that do not have this package installed.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_tokens(tokens: list[str]) -> object:
        return json.loads(
            "".join(tokens),
            parse_int=lambda digits: (
                int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else True
            ),
            parse_float=lambda _: True,
            parse_constant=reject_constant,
        )

    def parse_document(document: str) -> object:
        """Parse JSON, replacing each nested array or object with ``true`` after validating it."""
        stack = [[]]
        for token in _TOKEN.findall(document):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                parse_tokens(stack.pop())
                stack[-1].append(" true ")
        return parse_tokens([token for level in stack[:3] for token in level])

    def normalize(document: str | None) -> str | None:
        try:
            parsed = document and parse_document(document)
        except ValueError:
            return None
        return (
            json.dumps({name: parsed.get(name) for name in field_names})
            if isinstance(parsed, dict)
            else None
        )

    @F.arrow_udf("string")
    def normalize_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(normalize, documents.to_numpy(zero_copy_only=False)), pa.string()
        )

    return normalize_udf(F.make_valid_utf8(json_col))
