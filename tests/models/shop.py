"""Reference implementations of the shop write replay (applied sequentially to Python dicts) and the data dictionary."""

import itertools
import re

from backhaul.sources.tables import SCHEMAS
from tests.support import read_distinct_sorted_rows, read_stored_rows

_ORDER_FIELDS = ("customer_id", "order_date", "total_amount")


class Shop:
    def __init__(self, data_dir):
        self.customers = {
            row["id"]: row["name"]
            for row in read_distinct_sorted_rows(data_dir, "shop_customers")
        }
        self.orders = {
            row["id"]: row for row in read_distinct_sorted_rows(data_dir, "shop_orders")
        }
        self.lines = {
            row["id"]: row["order_id"]
            for row in read_distinct_sorted_rows(data_dir, "shop_order_items")
        }
        changes = read_distinct_sorted_rows(data_dir, "shop_changes")
        referenced_ids = [
            row[name] for row in changes for name in ("customer_id", "new_customer_id")
        ]
        self.customer_ids = self._after(
            self.customers,
            referenced_ids,
            (row["customer_id"] for row in self.orders.values()),
        )
        self.order_ids = self._after(
            self.orders, self.lines.values(), (row["order_id"] for row in changes)
        )
        self.applied = {
            row["seq"]: bool(getattr(self, row["op"], lambda **_: False)(**row))
            for row in changes
        }

    @staticmethod
    def _after(*id_iterables):
        return itertools.count(
            max(
                (key for key in itertools.chain(*id_iterables) if key is not None),
                default=0,
            )
            + 1
        )

    def _orders_of(self, customer_id) -> list[int]:
        return [
            order_id
            for order_id, order in self.orders.items()
            if order["customer_id"] == customer_id
        ]

    def save_customer(self, customer_id, name, **_):
        if name is not None and len(name) <= 255:
            self.customers[
                next(self.customer_ids) if customer_id is None else customer_id
            ] = name
            return True

    def save_order(self, order_id, **change):
        updates = {
            name: change[name] for name in _ORDER_FIELDS if change[name] is not None
        }
        is_customer_valid = (
            "customer_id" not in updates or updates["customer_id"] in self.customers
        )
        if is_customer_valid and (
            order_id in self.orders or len(updates) == len(_ORDER_FIELDS)
        ):
            self.orders.setdefault(
                next(self.order_ids) if order_id is None else order_id, {}
            ).update(updates)
            return True

    def delete_order(self, order_id, **_):
        if self.orders.pop(order_id, None):
            self.lines = {
                line_id: parent_id
                for line_id, parent_id in self.lines.items()
                if parent_id != order_id
            }
            return True

    def delete_customer(self, customer_id, **_):
        if customer_id in self.customers:
            del self.customers[customer_id]
            return all(map(self.delete_order, self._orders_of(customer_id)))

    def renumber_customer(self, customer_id, new_customer_id, **_):
        if (
            customer_id in self.customers
            and new_customer_id is not None
            and new_customer_id not in self.customers
        ):
            self.customers[new_customer_id] = self.customers.pop(customer_id)
            for order_id in self._orders_of(customer_id):
                self.orders[order_id]["customer_id"] = new_customer_id
            return True


def replay_shop_writes(data_dir):
    shop = Shop(data_dir)
    for key, name in shop.customers.items():
        yield "shop_customers", key, None, name, None, None
    for key, order in shop.orders.items():
        yield "shop_orders", key, order["customer_id"], None, order[
            "order_date"
        ], order["total_amount"]
    for key, order_id in shop.lines.items():
        yield "shop_order_items", key, order_id, None, None, None


def catalog_databases(data_dir):
    sales_tables = ("shop_customers", "shop_orders", "shop_order_items")
    for database, table in [
        *(("sales", name) for name in sales_tables),
        ("people", "person_docs"),
        ("inbox", "shop_changes"),
    ]:
        rows = read_stored_rows(data_dir, table)
        for position, (name, data_type) in enumerate(
            re.findall(r"(\w+) (\w+(?:\(.*?\))?)", SCHEMAS[table]), 1
        ):
            yield database, table, name, position, data_type, len(rows), sum(
                row[name] is None for row in rows
            )


MODELS = (replay_shop_writes, catalog_databases)
