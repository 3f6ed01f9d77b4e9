"""Crime statistics: from report requests and stored HTML responses to monthly series and their analysis."""
