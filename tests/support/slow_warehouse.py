"""DuckDB reference pipeline for end-to-end tests, running each stage in order as plain inserts and updates."""

import pyarrow as pa

from homeledger.plans import cleaning_sql, landing_sql, normalizing_sql, refreshing_sql
from homeledger.sources.schemas import LOOKUP_DIMENSIONS, WAREHOUSE_SCHEMAS
from tests.support import slow_pages
from tests.support.tables import open_duckdb

_FETCH_SUCCEEDED = "html IS NOT NULL AND fetch_error IS NULL"


class SlowWarehouse:
    def __init__(self, data_dir: str, with_stored_tables: bool = True):
        self.database = open_duckdb(data_dir)
        self.run = self.database.execute
        for table in () if with_stored_tables else WAREHOUSE_SCHEMAS:
            self.run(f"DELETE FROM {table}")
        for table in (
            "fetched_pages",
            "scraped_listings",
            "observations",
            "listings",
            "raw_listings",
        ):
            self.set(f"given_{table}", f"FROM {table}")

    def set(self, table: str, sql: str) -> None:
        self.run(f"CREATE OR REPLACE TABLE {table} AS {sql}")

    def read_pages(self) -> "SlowWarehouse":
        """Populate sightings, ad_texts (keyed by fetch_id), probes and page_records from the fetched pages."""
        self.set(
            "pages",
            "SELECT DISTINCT * FROM fetched_pages LEFT JOIN feeds USING (feed_id)",
        )

        def select_pages(kind, condition):
            cursor = self.run(
                f"SELECT * FROM pages WHERE kind = '{kind}' AND {condition}"
            )
            return [
                dict(zip([column[0] for column in cursor.description], row))
                for row in cursor.fetchall()
            ]

        def insert_rows(table, rows):
            self.database.register(
                "new_rows", pa.Table.from_struct_array(pa.array(rows))
            )
            self.run(f"INSERT INTO {table} BY NAME FROM new_rows")

        self.run(
            "CREATE TABLE sightings (feed_id BIGINT, url VARCHAR, fetch_id BIGINT, fetched_at TIMESTAMP)"
        )
        self.run(
            "CREATE TABLE probes (fetch_id BIGINT, url VARCHAR, state VARCHAR, observed_price BIGINT)"
        )
        self.run("DELETE FROM ad_texts")
        sightings, texts, probes = [], [], []
        for page in select_pages("search", _FETCH_SUCCEEDED):
            search_metadata = {
                name: page[name] for name in ("feed_id", "fetch_id", "fetched_at")
            }
            urls = slow_pages.links(page["platform"], page["base_url"], page["html"])
            sightings += [search_metadata | {"url": url} for url in urls]
        for page in select_pages("detail", _FETCH_SUCCEEDED):
            detail_metadata = {
                name: page[name] for name in ("feed_id", "url", "fetched_at")
            } | {"text_id": page["fetch_id"]}
            texts.append(
                detail_metadata
                | slow_pages.extract_detail_texts(page["platform"], page["html"])
            )
        for page in select_pages("recheck", "true"):
            html = page["html"] if page["fetch_error"] is None else None
            state, price = slow_pages.parse_recheck(
                page["platform"], html, page["final_url"] != page["url"]
            )
            probes.append(
                {
                    "fetch_id": page["fetch_id"],
                    "url": page["url"],
                    "state": state,
                    "observed_price": price,
                }
            )
        for table, rows in (
            ("sightings", sightings),
            ("ad_texts", texts),
            ("probes", probes),
        ):
            insert_rows(table, rows)

        self.set(
            "cleaned_pages",
            f"SELECT text_id AS fetch_id, * FROM ({cleaning_sql.CLEANED_ADS})",
        )
        self.set(
            "followed_pages",
            """SELECT * FROM cleaned_pages SEMI JOIN sightings USING (feed_id, url)
               QUALIFY row_number() OVER (PARTITION BY feed_id, url ORDER BY fetched_at, fetch_id) = 1""",
        )
        self.set(
            "page_records",
            f"SELECT feed_id, fetch_id, {landing_sql.LANDING_COLUMNS} FROM followed_pages WHERE reason IS NULL",
        )
        return self

    def ingest(self) -> None:
        self.land(
            "SELECT fetch_id AS record_id, * EXCLUDE (fingerprint, processed) FROM page_records"
        )

    def land(self, records_sql: str) -> None:
        self.set("scraped_listings", records_sql)
        self.set("raw_listings", landing_sql.LANDING_TABLE)

    def normalize(self) -> None:
        def insert_with_ids(table, id_column, source_sql):
            # Start new IDs high enough to avoid matching orphaned foreign keys in existing rows.
            id_offset_sql = (
                f"(SELECT greatest(max({id_column}), 10000000) FROM {table})"
            )
            numbered_sql = f"SELECT {id_offset_sql} + row_number() OVER () AS {id_column}, * FROM ({source_sql})"
            self.run(f"INSERT INTO {table} BY NAME {numbered_sql}")

        def build_lookup_sql(dimension):
            return f"(SELECT member_id FROM lookups WHERE dimension = '{dimension}' AND name = a.{dimension}) AS {dimension}_id"

        insert_with_ids(
            "counties",
            "county_id",
            f"SELECT county FROM ({normalizing_sql.LOADED_COUNTIES}) WHERE is_new",
        )
        localities_sql = (
            f"({normalizing_sql.LOADED_LOCALITIES}) JOIN counties USING (county)"
        )
        insert_with_ids(
            "localities",
            "locality_id",
            f"SELECT county_id, city FROM {localities_sql} WHERE is_new",
        )
        insert_with_ids(
            "lookups",
            "member_id",
            f"SELECT dimension, name FROM ({normalizing_sql.LOADED_LOOKUPS}) WHERE is_new",
        )
        insert_with_ids(
            "listings",
            "listing_id",
            f"""SELECT stored_locality_id AS locality_id, {", ".join(map(build_lookup_sql, LOOKUP_DIMENSIONS))}, area_m2, floor,
                       build_year, layout, price, published_on, fingerprint
                FROM ({normalizing_sql.ADDED_LISTINGS}) a""",
        )
        child_rows_template = "SELECT stored_id AS listing_id, * EXCLUDE (fingerprint, stored_id) FROM ({})"
        insert_with_ids(
            "listing_history",
            "history_id",
            child_rows_template.format(normalizing_sql.OPENED_HISTORY),
        )
        insert_with_ids(
            "listing_images",
            "image_id",
            child_rows_template.format(normalizing_sql.ADDED_IMAGES),
        )
        self.run(
            "UPDATE raw_listings SET processed = true WHERE fingerprint IN (SELECT fingerprint FROM listings)"
        )

    def refresh_from_pages(self) -> None:
        self.refresh(
            """SELECT fetch_id AS check_id, url, observed_price, fetch_error, fetched_at AS checked_at
               FROM probes JOIN pages USING (fetch_id, url)"""
        )

    def refresh(self, observations_sql: str) -> None:
        self.set("observations", observations_sql)
        self.set("prices", refreshing_sql.UPDATED_PRICES)
        self.set(
            "listing_history",
            f"""SELECT row_number() OVER (ORDER BY listing_id, version) AS history_id, * EXCLUDE (version, change)
                FROM ({refreshing_sql.MERGED_HISTORY})""",
        )
        self.run(
            "UPDATE listings SET price = prices.price FROM prices WHERE prices.listing_id = listings.listing_id"
        )

    def select(self, source_sql: str, columns: list[str]) -> tuple:
        """Return the (connection, SQL) arguments for ``assert_matches_sql``, selecting ``columns`` from a query."""
        return self.database, f"SELECT {', '.join(columns)} FROM ({source_sql})"


DESCRIBED_LISTINGS = f"""
SELECT *, (SELECT listing_id FROM given_listings WHERE listing_id = l.listing_id) AS stored_id,
    (SELECT count(*) FROM listing_history WHERE listing_id = l.listing_id) AS history_rows,
    (SELECT count(*) FROM listing_images WHERE listing_id = l.listing_id) AS image_rows,
    (SELECT arg_max(status, history_id) FROM listing_history WHERE listing_id = l.listing_id) AS status,
    (SELECT arg_max(valid_from, history_id) FROM listing_history WHERE listing_id = l.listing_id) AS valid_from
FROM ({normalizing_sql.NAMED_LISTINGS}) l
"""

VERSIONED_HISTORY = """
SELECT h.*, row_number() OVER (PARTITION BY listing_id ORDER BY history_id)::INTEGER AS version,
       l.price AS listing_price, l.fingerprint, g.listing_id AS stored_id
FROM listing_history h LEFT JOIN listings l USING (listing_id) LEFT JOIN given_listings g USING (listing_id)
"""

LANDING_ROWS = "SELECT *, fingerprint NOT IN (SELECT fingerprint FROM given_raw_listings) AS is_new FROM raw_listings"
