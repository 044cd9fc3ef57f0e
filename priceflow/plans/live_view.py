"""The NOK view as a view of the catalog, published once.

It reads the item table and the rates through catalog tables that every ingest and refresh points to what they wrote, so it
shows each later write without being defined again. Sessions that share a metastore share the view; one that has read it
before may keep the earlier locations until it refreshes the tables or ``spark.sql.metadataCacheTTLSeconds`` has passed.
"""

from __future__ import annotations

from priceflow.plans.refresh_job import ReferenceTables
from priceflow.sources.tables import ItemStore

LIVE_NOK_VIEW = "live_item_prices_nok"

# The same conversion as priceflow.operators.convert.convert_prices. Spark broadcasts the rates while their files are small.
DEFINITION = """
CREATE OR REPLACE VIEW {view} AS
SELECT i.id, i.item, CAST(round(i.price * r.exchange_rate, 2) AS decimal(18,2)) AS price, r.target_currency AS currency
FROM {items} i LEFT JOIN {rates} r ON r.base_currency = i.currency AND r.target_currency = 'NOK'
ORDER BY i.id
"""


def publish_live_view(store: ItemStore, reference: ReferenceTables, view: str = LIVE_NOK_VIEW) -> str:
    """Define the view over a store and reference tables that both have a ``catalog_name``; returns its name."""
    if not store.catalog_name or not reference.catalog_name:
        raise ValueError("a live view needs a store and reference tables with a catalog_name")
    store.show()
    reference.show()
    store.spark.sql(DEFINITION.format(view=view, items=store.catalog_name, rates=reference.catalog_name))
    return view
