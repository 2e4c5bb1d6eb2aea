"""regulus: daily gaming regulatory reports as Spark DataFrame jobs.

The package turns raw gaming tables (casino play, sportsbook totals, bets and
their legs, the payment ledger and player records) into the daily regulatory
report tables, renders them as namespaced XML documents, splits them into
size-bounded numbered parts, packages them as zip archives and keeps a
delivery manifest. Around the four daily reports sit audits of the source
data, incremental merges, streaming variants and analytic rollups.

Layout:
    sources    reading source tables and delivered report files
    functions  column-level helpers (dates, text, money, hashing, XML)
    operators  reusable DataFrame operators (ranking, part sizing, upserts)
    plans      the report and audit jobs themselves
    streaming  Structured Streaming versions of the summaries
"""

__version__ = "0.1.0"
