"""The marketplace's sales funnel: views, opens, cart additions and orders per card and day."""
