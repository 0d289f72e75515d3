SELECT * EXCLUDE (key_json, document_json, decodable) FROM ({envelopes}) WHERE decodable
