"""Reading the traffic log, the gateway rule file and the content dictionary; writing tables."""

from edrscope.sources.dictionary import dictionary_lookup, read_dictionary
from edrscope.sources.gateways import gateway_pairs, read_gateway_xml, write_gateway_xml
from edrscope.sources.log import read_log, read_log_files, scan_table
from edrscope.sources.tables import overwrite_partitions, write_table

__all__ = [
    "dictionary_lookup",
    "gateway_pairs",
    "overwrite_partitions",
    "read_dictionary",
    "read_gateway_xml",
    "read_log",
    "read_log_files",
    "scan_table",
    "write_gateway_xml",
    "write_table",
]
