"""Fixed schemas of the two registry records, the landing table and the snapshot.

The registry schemas decide how a JSON answer is read: names match exactly, absent fields and
JSON null become null, fields outside the schema are ignored, and any JSON value in a string
field is kept as its text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


_ACTIVITY = ArrayType(StructType(_strings("code", "text")), True)

_OPTION = StructType(
    [StructField("optante", BooleanType(), True)]
    + _strings("data_opcao", "data_exclusao", "ultima_atualizacao")
)

# The Receita answer: 31 top-level fields in the order the registry documents them.
RECEITA_SCHEMA = StructType(
    _strings("status", "ultima_atualizacao", "cnpj", "tipo", "porte", "nome", "fantasia", "abertura")
    + [
        StructField("atividade_principal", _ACTIVITY, True),
        StructField("atividades_secundarias", _ACTIVITY, True),
    ]
    + _strings(
        "natureza_juridica", "logradouro", "numero", "complemento", "cep", "bairro", "municipio",
        "uf", "email", "telefone", "efr", "situacao", "data_situacao", "motivo_situacao",
        "situacao_especial", "data_situacao_especial", "capital_social",
    )
    + [
        StructField(
            "qsa",
            ArrayType(StructType(_strings("nome", "qual", "pais_origem", "nome_rep_legal", "qual_rep_legal"))),
            True,
        ),
        StructField("simples", _OPTION, True),
        StructField("simei", _OPTION, True),
        StructField(
            "billing",
            StructType([StructField("free", BooleanType(), True), StructField("database", BooleanType(), True)]),
            True,
        ),
    ]
)

_S, _I, _L = StringType(), IntegerType(), LongType()

# The Brasil API answer: 49 top-level fields with their types, in the registry's order.
_BRASIL_API_TOP = [
    ("uf", _S), ("cep", _S), ("cnpj", _S), ("pais", _S), ("email", _S), ("porte", _S),
    ("bairro", _S), ("numero", _S), ("ddd_fax", _S), ("municipio", _S), ("logradouro", _S),
    ("cnae_fiscal", _L), ("codigo_pais", _S), ("complemento", _S), ("codigo_porte", _I),
    ("razao_social", _S), ("nome_fantasia", _S), ("capital_social", _L), ("ddd_telefone_1", _S),
    ("ddd_telefone_2", _S), ("opcao_pelo_mei", _S), ("descricao_porte", _S),
    ("codigo_municipio", _I), ("natureza_juridica", _S), ("situacao_especial", _S),
    ("opcao_pelo_simples", _S), ("situacao_cadastral", _I), ("data_opcao_pelo_mei", _S),
    ("data_exclusao_do_mei", _S), ("cnae_fiscal_descricao", _S), ("codigo_municipio_ibge", _I),
    ("data_inicio_atividade", _S), ("data_situacao_especial", _S), ("data_opcao_pelo_simples", _S),
    ("data_situacao_cadastral", _S), ("nome_cidade_no_exterior", _S), ("codigo_natureza_juridica", _I),
    ("data_exclusao_do_simples", _S), ("motivo_situacao_cadastral", _I),
    ("ente_federativo_responsavel", _S), ("identificador_matriz_filial", _I),
    ("qualificacao_do_responsavel", _I), ("descricao_situacao_cadastral", _S),
    ("descricao_tipo_de_logradouro", _S), ("descricao_motivo_situacao_cadastral", _S),
    ("descricao_identificador_matriz_filial", _S),
]

# Partner entries of a Brasil API answer.
_BRASIL_API_PARTNER = [
    ("pais", _S), ("nome_socio", _S), ("codigo_pais", _S), ("faixa_etaria", _S),
    ("cnpj_cpf_do_socio", _S), ("qualificacao_socio", _S), ("codigo_faixa_etaria", _I),
    ("data_entrada_sociedade", _S), ("identificador_de_socio", _I), ("cpf_representante_legal", _S),
    ("nome_representante_legal", _S), ("codigo_qualificacao_socio", _I),
    ("qualificacao_representante_legal", _S), ("codigo_qualificacao_representante_legal", _I),
]


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


BRASIL_API_SCHEMA = StructType(
    _struct(_BRASIL_API_TOP).fields
    + [
        StructField("qsa", ArrayType(_struct(_BRASIL_API_PARTNER)), True),
        StructField("cnaes_secundarios", ArrayType(_struct([("codigo", _L), ("descricao", _S)])), True),
        StructField(
            "regime_tributario",
            ArrayType(_struct([
                ("ano", _I), ("cnpj_da_scp", _S), ("forma_de_tributacao", _S),
                ("quantidade_de_escrituracoes", _I),
            ])),
            True,
        ),
    ]
)

RECEITA = "receita"
BRASIL_API = "brasil_api"
SOURCES = (RECEITA, BRASIL_API)

SOURCE_SCHEMAS = {RECEITA: RECEITA_SCHEMA, BRASIL_API: BRASIL_API_SCHEMA}

# One landed request attempt, as the fetch stage writes it.
RESPONSE_SCHEMA = StructType([
    StructField("response_id", LongType(), False),
    StructField("data", StringType(), False),
    StructField("source", StringType(), False),
    StructField("cnpj", StringType(), False),
    StructField("requested_at", TimestampType(), False),
    StructField("attempt", IntegerType(), False),
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("error", StringType(), True),
])

WORKLIST_SCHEMA = StructType(_strings("data", "lista_cnpjs"))

SNAPSHOT_COLUMNS = [
    "cnpj", "pais", "atividade_principal", "atividades_secundarias", "telefone", "nome",
    "data_inicio_atividade", "cnae_fiscal_descricao", "capital_social", "data_processamento",
]

# The stored company snapshot; data_processamento is the partition column and stays a string.
SNAPSHOT_SCHEMA = StructType(
    [StructField(c, LongType() if c == "capital_social" else StringType(), True) for c in SNAPSHOT_COLUMNS]
)

PARTITION_COLUMN = "data_processamento"
