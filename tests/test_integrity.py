"""Check that constraints are persisted with a table and enforced on every write."""

import random
from collections import Counter
from pathlib import Path

import pytest

from fitloom.operators.guarded_table import GuardedTable
from fitloom.runtime import create_local_dataframe
from fitloom.session import new_session
from fitloom.sources.integrity import Constraints, ConstraintViolation
from fitloom.sources.layout import Buckets
from fitloom.sources.warehouse import Warehouse

SCHEMA = "shop int, `item.no` int, price int, name string"
CONSTRAINTS = Constraints(
    primary_key=["shop", "item.no"], not_null="name", checks={"positive": "price > 0"}
)
VALID_ROWS = [(1, 1, 5, "a"), (1, 2, None, "b"), (2, 1, 7, "c")]


def stored(warehouse):
    return Counter(map(tuple, warehouse.read("stock").collect()))


@pytest.mark.parametrize("buckets", [None, Buckets("shop", 4)])
def test_append_from_new_session_enforces_constraints_atomically(
    spark, warehouse, buckets
):
    warehouse.replace(
        "stock",
        create_local_dataframe(spark, VALID_ROWS, SCHEMA),
        buckets=buckets,
        constraints=CONSTRAINTS,
    )
    reopened = Warehouse(new_session(spark), warehouse.root)
    assert reopened.definition("stock").constraints == CONSTRAINTS

    batch = [
        (3, 1, 1, "new"),
        (1, 1, 5, "taken"),
        *[(4, 4, 1, "copy")] * 3,
        (None, 1, 0, None),
        (5, 5, -1, "d"),
    ]
    with pytest.raises(ConstraintViolation) as exc_info:
        reopened.append("stock", create_local_dataframe(reopened.spark, batch, SCHEMA))
    assert exc_info.value.counts == {
        "shop_not_null": 1,
        "name_not_null": 1,
        "positive": 2,
        "primary_key": 3,
    }
    assert (
        stored(reopened) == Counter(VALID_ROWS)
        and len(list(Path(warehouse.root, "stock").iterdir())) == 1
    )

    reopened.append("stock", create_local_dataframe(reopened.spark, batch[:1], SCHEMA))
    assert stored(warehouse) == Counter([*VALID_ROWS, batch[0]])


def test_rejected_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("stock", create_local_dataframe(spark, VALID_ROWS, SCHEMA))
    with pytest.raises(ConstraintViolation, match="3 rows break primary_key"):
        warehouse.replace(
            "stock",
            create_local_dataframe(spark, VALID_ROWS * 2, SCHEMA),
            constraints=CONSTRAINTS,
        )
    assert stored(warehouse) == Counter(VALID_ROWS)


def test_adds_and_drops_constraints_without_rewriting_data(spark, warehouse):
    df = create_local_dataframe(spark, VALID_ROWS, SCHEMA)
    warehouse.replace("stock", df)
    original_locations = warehouse.locations("stock")
    with pytest.raises(ConstraintViolation, match="price_not_null"):
        warehouse.constrain("stock", Constraints(not_null="price"))
    warehouse.constrain("stock", CONSTRAINTS)
    assert warehouse.locations("stock") == original_locations
    with pytest.raises(ConstraintViolation):
        Warehouse(spark, warehouse.root).append("stock", df)

    warehouse.constrain("stock", None)
    warehouse.append("stock", df)
    assert stored(warehouse) == Counter(VALID_ROWS * 2)


def test_batch_inserts_match_row_by_row_inserts(spark, warehouse):
    rng = random.Random(0)
    table = GuardedTable(warehouse, "stock")
    table.create(
        create_local_dataframe(spark, [], SCHEMA), CONSTRAINTS, Buckets("shop", 4)
    )
    expected, inserted_keys = Counter(), set()
    for batch_size in (300, 0, 300):
        choices = (
            [None, 0, 0, 0, *range(9)],
            range(8),
            [None, -1, 1, 2],
            [None, "a", "b", "c"],
        )
        batch = [(seq_no, *map(rng.choice, choices)) for seq_no in range(batch_size)]
        batch += batch[:40]
        for _, shop, item, price, name in sorted(batch, key=lambda row: row[0]):
            violations = {
                "shop_not_null": shop is None,
                "name_not_null": name is None,
                "positive": price == -1,
            }
            violations["primary_key"] = (shop, item) in inserted_keys
            reason = next(filter(violations.get, violations), None)
            inserted_keys |= set() if reason else {(shop, item)}
            expected[shop, item, price, name, reason] += 1
        table.insert(
            create_local_dataframe(
                spark, rng.sample(batch, len(batch)), f"turn int, {SCHEMA}"
            ),
            order=["turn"],
        )
    assert Counter(map(tuple, table.outcomes().collect())) == expected


def test_rejects_duplicate_constraint_names():
    with pytest.raises(ValueError):
        Constraints(not_null="name", checks={"name_not_null": "true"})
