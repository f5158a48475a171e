"""File discovery, dataset routing and record parsing for the shop's exports."""
