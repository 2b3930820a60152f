"""Writers for tables, audits and published messages."""

from marketlens.sinks.messages import encode_quotes, publish_to_folder, publish_to_kafka

__all__ = [
     "encode_quotes",
    "publish_to_folder", "publish_to_kafka",
    
]
