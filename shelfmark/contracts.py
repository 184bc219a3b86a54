"""Field contracts: the ordered, typed fields that are loaded from an entity's raw records."""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

# The five field types, with the type of column each is stored in.
COLUMN_TYPES = {
    "str": "string",
    "int": "bigint",
    "float": "double",
    "bool": "boolean",
    "json": "string",
}

# What a whole field name must match.
FIELD_NAME_PATTERN = "[a-zA-Z_][a-zA-Z0-9_]*"


class ContractError(ValueError):
    """A contract cannot be used to load data."""


class Field(NamedTuple):
    name: str
    type: str

    @property
    def column_type(self) -> str:
        return COLUMN_TYPES[self.type]

    @property
    def can_misfit(self) -> bool:
        """Whether some JSON values cannot be stored in this field."""
        return self.column_type != "string"


def is_valid_name(name: object) -> bool:
    return isinstance(name, str) and re.fullmatch(FIELD_NAME_PATTERN, name) is not None


def build_schema_ddl(fields: Iterable[Field]) -> str:
    """The DDL of a table with one column per field."""
    return ", ".join(f"`{field.name}` {field.column_type}" for field in fields)


@dataclass(frozen=True)
class Contract:
    """An entity's fields in column order. Only valid contracts can be constructed.

    A generated contract also notes the folders it was sampled from and the keys that were left
    out because they cannot be column names.
    """

    entity: str
    fields: tuple[Field, ...]
    sampled_partitions: tuple[str, ...] = ()
    left_out_keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        faults = [
            f"invalid name {f.name!r}" for f in self.fields if not is_valid_name(f.name)
        ]
        faults += [
            f"invalid type {f.type!r} of {f.name!r}"
            for f in self.fields
            if f.type not in COLUMN_TYPES
        ]
        if not self.fields:
            faults.append("no fields")
        if len(set(self.names)) < len(self.fields):
            faults.append("a field is declared twice")
        if faults:
            raise ContractError(f"Contract of {self.entity}: {'; '.join(faults)}")

    @classmethod
    def of(cls, entity: str, /, **types: str) -> "Contract":
        """Declare a contract in code: `Contract.of("works", id="str", fwci="float")`."""
        return cls(entity, tuple(Field(*item) for item in types.items()))

    @property
    def name(self) -> str:
        """The entity as an upper-case identifier: `WORK_TYPES_SCHEMA` for work-types."""
        return (
            re.sub(r"\W|^(?=\d)", "_", self.entity, flags=re.ASCII).upper() + "_SCHEMA"
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def pick(self, names: Iterable[str]) -> list[Field]:
        declared = dict(self.fields)
        try:
            return [Field(name, declared[name]) for name in names]
        except KeyError as missing:
            raise ContractError(
                f"Contract of {self.entity} has no field {missing}"
            ) from None

    def extended(self, /, **types: str) -> "Contract":
        """This contract with more fields at its end."""
        return replace(
            self, fields=self.fields + tuple(Field(*item) for item in types.items())
        )

    def with_keys(self, types: Mapping[str, str]) -> "Contract":
        """This contract with the undeclared keys of `types` at its end, in code point order.

        A key is left out if it is no valid name, or differs only in case from an earlier field.
        """
        taken = {name.lower() for name in self.names}
        added = {}
        left_out = []
        for key in sorted(types.keys() - set(self.names)):
            if is_valid_name(key) and key.lower() not in taken:
                taken.add(key.lower())
                added[key] = types[key]
            else:
                left_out.append(key)
        return replace(self.extended(**added), left_out_keys=tuple(left_out))

    def check_succeeds(self, earlier: "Contract") -> None:
        """Fail unless files written under `earlier` can be read under this contract."""
        changed = [field.name for field in earlier.fields if field not in self.fields]
        if changed:
            raise ContractError(
                f"Contract of {self.entity} drops or retypes stored {changed}"
            )

    def to_json(self) -> str:
        document = {
            "name": self.name,
            "entity": self.entity,
            "sampled_partitions": self.sampled_partitions,
            "left_out_keys": self.left_out_keys,
            "fields": dict(self.fields),
        }
        return json.dumps(document, indent=2) + "\n"

    @classmethod
    def from_json(cls, text: str) -> "Contract":
        try:
            document = json.loads(text)
            return cls(
                document["entity"],
                tuple(Field(*item) for item in document["fields"].items()),
                tuple(document.get("sampled_partitions", ())),
                tuple(document.get("left_out_keys", ())),
            )
        except (json.JSONDecodeError, KeyError, TypeError, AttributeError) as error:
            raise ContractError(f"Not a contract file: {error!r}") from error
