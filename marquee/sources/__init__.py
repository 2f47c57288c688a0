"""Where data comes from and goes to.

``landing`` reads the landed line tables, ``files`` reads and writes CSV,
JSON, Parquet and text, ``scratch`` names folders under the shared checkpoint
folder, and ``batches`` keeps what each batch of a job adds.
"""
