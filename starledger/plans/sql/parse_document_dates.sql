SELECT request_no, parsed_time, matched_format FROM dated_documents
