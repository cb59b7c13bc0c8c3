"""Jobs on a shop's customers, orders, order lines and queued writes."""
