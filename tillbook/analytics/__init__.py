"""Analytics beyond the standard reports: daily cash, shortage drivers, sales, vendors, peers and ownership."""
