"""DataFrame operators over landed records and change frames."""
