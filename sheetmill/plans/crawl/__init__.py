"""Jobs that process the fetch logs to discover reports and their attachments from listing pages."""
