"""medledger: Spark jobs for pharmaceutical wholesale data.

The package turns an ERP stock ledger, daily stock reports, party and goods
master data, raw customer rows from several source systems and a database
change stream into a sales and purchase star schema, stock reports, a merged
customer list and mirrored wide-column tables.

Layout:
    functions/  column expressions (dates, text, measures, rule tables)
    operators/  DataFrame-to-DataFrame jobs
    sources/    table readers and writers (Parquet, ORC, CSV, JDBC, search documents)
    plans/      end-to-end jobs of (spark, data_dir) that read the input tables
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
