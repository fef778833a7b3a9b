"""Load the order and payment fact tables. Both are append-only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.customer_dimension import current_keys
from tillhouse.operators.facts import (
    first_valid_payments,
    build_order_facts,
    build_payment_facts,
    validate_orders,
    validate_payments,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DIM_CUSTOMER,
    DIM_PAYMENT_METHOD,
    DIM_PROMOTION,
    DIM_RESTAURANT,
    FACT_ORDERS,
    FACT_PAYMENTS,
    ORDERS,
    PAYMENTS,
    REJECTED_ORDERS,
    REJECTED_PAYMENTS,
    Table,
)

_ORDER_ID_COLUMNS = ["order_id", "restaurant_id", "customer_id", "promotion_id"]
_PAYMENT_ID_COLUMNS = ["payment_id", "order_id", "restaurant_id"]
_ORDER_FACT_INPUTS = {"promotion_id", "creation_date", "status", "discount"}
_UNUSED_ORDER_COLUMNS = ORDERS.columns.keys() - {
    *_ORDER_FACT_INPUTS,
    *FACT_ORDERS.columns,
    *REJECTED_ORDERS.columns,
}
_UNUSED_PAYMENT_COLUMNS = PAYMENTS.columns.keys() - {
    "amount",
    "status",
    *FACT_PAYMENTS.columns,
}


def load_order_facts(warehouse: Warehouse, batch: DataFrame | None = None) -> DataFrame:
    """Insert and return fact rows for orders not yet loaded, and quarantine invalid orders.

    ``batch`` must be materialized and have one row per order. It defaults to all stored orders.
    """
    with warehouse.transaction():
        orders = warehouse.read(ORDERS) if batch is None else batch
        batch_scope = _BatchScopedReader(warehouse, batch, _ORDER_ID_COLUMNS)
        restaurants = batch_scope.read(DIM_RESTAURANT, "restaurant_id")
        validated = validate_orders(
            orders.join(batch_scope.read(FACT_ORDERS, "order_id"), "order_id", "anti"),
            restaurants.select("restaurant_id", "restaurant_key"),
            current_keys(batch_scope.read(DIM_CUSTOMER, "customer_id")),
        )
        validated = materialize(validated.drop(*_UNUSED_ORDER_COLUMNS), packed=True)
        promotions = batch_scope.read(DIM_PROMOTION, "promotion_id")
        facts = build_order_facts(
            validated, promotions.select("promotion_id", "promotion_key")
        )
        return batch_scope.write(FACT_ORDERS, facts, REJECTED_ORDERS, validated)


def load_payment_facts(
    warehouse: Warehouse, batch: DataFrame | None = None
) -> DataFrame:
    """Insert and return fact rows for payments not yet loaded, and quarantine invalid payments.

    ``batch`` must be materialized and defaults to all stored payments. It may contain several
    versions of a payment, each with its ``position``; the first valid version is loaded.
    """
    with warehouse.transaction():
        payments = warehouse.read(PAYMENTS) if batch is None else batch
        batch_scope = _BatchScopedReader(warehouse, batch, _PAYMENT_ID_COLUMNS)
        validated = validate_payments(
            payments.join(
                batch_scope.read(FACT_PAYMENTS, "payment_id"), "payment_id", "anti"
            ),
            batch_scope.read(FACT_ORDERS, "order_id"),
            batch_scope.read(DIM_PAYMENT_METHOD, "restaurant_id"),
        )
        if batch is not None:
            validated = first_valid_payments(validated, F.col("reason").isNotNull())
        validated = materialize(validated.drop(*_UNUSED_PAYMENT_COLUMNS), packed=True)
        return batch_scope.write(
            FACT_PAYMENTS, build_payment_facts(validated), REJECTED_PAYMENTS, validated
        )


class _BatchScopedReader:
    """Table access filtered by a batch's ``ids`` columns, or unfiltered if there is no batch."""

    def __init__(self, warehouse: Warehouse, batch: DataFrame | None, ids: list[str]):
        self._warehouse = warehouse
        self._ids = None if batch is None else KeySet(batch.select(ids))

    def read(self, table: Table, key_col: str) -> DataFrame:
        if self._ids is None:
            return self._warehouse.read(table)
        df = self._warehouse.read(table, self._ids.only(key_col))
        # When both sides are small, a shuffle hash join runs in one task and avoids a broadcast job.
        return df.hint("shuffle_hash") if self._ids.are_few else df

    def write(
        self,
        fact_table: Table,
        rows: DataFrame,
        reject_table: Table,
        validated: DataFrame,
    ) -> DataFrame:
        """Append the fact rows, record invalid rows as rejects, and clear rejects that now loaded."""
        warehouse = self._warehouse
        rejected = validated.filter("reason IS NOT NULL")

        def write_rejects() -> None:
            if self._ids is None:
                warehouse.replace(reject_table, rejected)
            else:
                warehouse.rewrite(
                    reject_table, self._ids.only(*reject_table.key), rejected
                )

        inserted, _ = run_concurrently(
            warehouse.spark, lambda: warehouse.append(fact_table, rows), write_rejects
        )
        return inserted
