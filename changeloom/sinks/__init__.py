"""Writers for collections, result tables and topic records."""
