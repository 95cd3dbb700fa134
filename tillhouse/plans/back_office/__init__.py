"""Back office jobs that process cart events into orders, payments, shipments, refunds and stock levels."""
