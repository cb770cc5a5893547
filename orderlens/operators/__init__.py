"""DataFrame -> DataFrame operators of the fulfilment and sentiment analytics."""
