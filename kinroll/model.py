"""Schemas, keys and constraints for the register's three tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# Allowed values for the gender and service name columns.
GENDERS = ("Male", "Female")
SERVICES = ("First Service", "Second Service", "Third Service")

# A sheet row or form submission holds up to three children.
SLOTS = (1, 2, 3)

CONTACT_COLUMNS = ("email", "phone_number", "secondary_phone_number")
VISIT_KEY = ("child_id", "service_name", "attendance_date")


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a register table. The first column is the primary key."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    allowed: Mapping[str, tuple[str, ...]]
    max_lengths: Mapping[str, int]
    owner: Table | None = None
    natural_key: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.schema.names[0]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [key for key in ((self.id_column,), self.natural_key) if key]


PARENTS = Table(
    name="parents",
    schema=columns(
        parent_id=LONG,
        full_name=TEXT,
        email=TEXT,
        gender=TEXT,
        phone_number=TEXT,
        secondary_phone_number=TEXT,
        role_in_church=TEXT,
        department_in_church=TEXT,
        means_of_identification=TEXT,
        address=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        is_active=BOOLEAN,
    ),
    required=("parent_id", "full_name", "gender"),
    allowed={"gender": GENDERS},
    max_lengths={
        "full_name": 200,
        "email": 255,
        "gender": 10,
        "phone_number": 20,
        "secondary_phone_number": 20,
        "role_in_church": 100,
        "department_in_church": 100,
        "means_of_identification": 100,
    },
)

CHILDREN = Table(
    name="children",
    schema=columns(
        child_id=LONG,
        parent_id=LONG,
        full_name=TEXT,
        date_of_birth=DATE,
        age=INT,
        age_group=TEXT,
        gender=TEXT,
        special_needs=TEXT,
        allergies=TEXT,
        relationship_to_parent=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        is_active=BOOLEAN,
    ),
    required=("child_id", "parent_id", "full_name", "gender"),
    allowed={"gender": GENDERS},
    max_lengths={
        "full_name": 200,
        "age_group": 50,
        "gender": 10,
        "relationship_to_parent": 50,
    },
    owner=PARENTS,
)

# Times of day are stored as zero-padded HH:MM:SS strings, which sort chronologically.
ATTENDANCE = Table(
    name="attendance",
    schema=columns(
        attendance_id=LONG,
        child_id=LONG,
        service_name=TEXT,
        attendance_date=DATE,
        check_in_time=TEXT,
        check_out_time=TEXT,
        was_present=BOOLEAN,
        checked_in_by=TEXT,
        notes=TEXT,
        created_at=TIMESTAMP,
    ),
    required=("attendance_id", "child_id", "service_name", "attendance_date"),
    allowed={"service_name": SERVICES},
    max_lengths={"service_name": 50, "checked_in_by": 200},
    owner=CHILDREN,
    natural_key=VISIT_KEY,
)

# In foreign key dependency order: each table comes before the tables that reference it.
TABLES = (PARENTS, CHILDREN, ATTENDANCE)


class Tables(NamedTuple):
    """One DataFrame for each table of the register."""

    parents: DataFrame
    children: DataFrame
    attendance: DataFrame

    def of(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def items(self) -> list[tuple[Table, DataFrame]]:
        return list(zip(TABLES, self))
