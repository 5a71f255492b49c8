"""Models for term sets and time series: classification, clustering, averaging and topics."""
